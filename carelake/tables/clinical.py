"""Encounters and clinical records.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

ENCOUNTER_DETAILS = table(
    "encounter_details",
    partition_by="client_id",
    columns="""
    HOSPITALIZATION_ID             hospitalization_id             int
    HEALTHRECORDKEY                health_record_key              int
    HealthTokenID                  health_token_id                binary
    HOSPITALIZATION_TYPE_CODE      hospitalization_type_code      string
    HOSPITALIZATION_TYPE_OTH_DESC  hospitalization_type_oth_desc  string
    HOSPITALNAME                   hospital_name                  string
    ADMISSION_DATE                 admission_date                 date
    HOSPITAL_SERVICE               hospital_service               string
    ADMIT_SOURCE                   admit_source                   string
    PATIENT_TYPE                   patient_type                   string
    DISCHARGE_DISPOSITION          discharge_disposition          string
    FINANCIAL_CLASS                financial_class                string
    ADMISSION_TYPE                 admission_type                 string
    ASSIGNED_PATIENT_LOCATION      assigned_patient_location      string
    PREADMIT_NUMBER                preadmit_number                string
    PRIOR_PATIENT_LOCATION         prior_patient_location         string
    TEMPORARY_LOCATION             temporary_location             string
    PREADMIT_TEST_INDICATOR        preadmit_test_indicator        string
    RE_ADMISSION_INDICATOR         re_admission_indicator         string
    AMBULATORY_STATUS              ambulatory_status              string
    VIP_INDICATOR                  vip_indicator                  string
    VISIT_NUMBER                   visit_number                   string
    CHARGE_PRICE_INDICATOR         charge_price_indicator         string
    COURTESY_CODE                  courtesy_code                  string
    CREDIT_RATING                  credit_rating                  string
    CONTRACT_CODE                  contract_code                  string
    DISCHARGE_DATE                 discharge_date                 date
    CONTRACT_EFFECTIVE_DATE        contract_effective_date        date
    CONTRACT_AMOUNT                contract_amount                decimal(18,4)
    CONTRACT_PERIOD                contract_period                string
    INTEREST_CODE                  interest_code                  string
    TRANSFER_TO_BAD_DEBT_CODE      transfer_to_bad_debt_code      string
    TRANSFER_TO_BAD_DEBT_DATE      transfer_to_bad_debt_date      date
    BAD_DEBT_AGENCY_CODE           bad_debt_agency_code           string
    BAD_DEBT_TRANSFER_AMOUNT       bad_debt_transfer_amount       decimal(18,4)
    BAD_DEBT_RECOVERY_AMOUNT       bad_debt_recovery_amount       decimal(18,4)
    DELETE_ACCOUNT_INDICATOR       delete_account_indicator       string
    DELETE_ACCOUNT_DATE            delete_account_date            date
    DISCHARGED_TO_LOCATION         discharged_to_location         string
    DIET_TYPE                      diet_type                      string
    BED_STATUS                     bed_status                     string
    ACCOUNT_STATUS                 account_status                 string
    PENDING_LOCATION               pending_location               string
    PRIOR_TEMPORARY_LOCATION       prior_temporary_location       string
    CURRENT_PATIENT_BALANCE        current_patient_balance        decimal(18,4)
    TOTAL_CHARGES                  total_charges                  decimal(18,4)
    TOTAL_ADJUSTMENTS              total_adjustments              decimal(18,4)
    TOTAL_PAYMENTS                 total_payments                 decimal(18,4)
    ALTERNATE_VISIT_ID             alternate_visit_id             string
    VISIT_INDICATOR                visit_indicator                string
    OTHER_HEALTHCARE_PROVIDER      other_healthcare_provider      string
    CREATED_BY                     created_by                     string
    CREATED_DATE                   created_date                   timestamp
    UPDATED_BY                     updated_by                     string
    UPDATED_DATE                   updated_date                   timestamp
    source_entry                   source_entry                   string
    INSURANCE_ID                   insurance_id                   int
    SERVICING_FACILITY             servicing_facility             string
    EPISODE_ID                     episode_id                     string
    HIE_SOURCE_CODE                hie_source_code                string
    PHYSICIAN_ID                   physician_id                   string
    DIAGNOSIS_CODE                 diagnosis_code                 string
    DIAGNOSIS_OTH_DESC             diagnosis_oth_desc             string
    NOTESTYPE                      notes_type                     string
    NOTES                          notes                          string
    PROCEDURE_CODE                 procedure_code                 string
    PROCEDURE_OTH_DESC             procedure_oth_desc             string
    PRODUCT                        product                        string
    AUTH_TYPE                      auth_type                      string
    ACUTE                          acute                          string
    SUB                            sub                            string
    SNF                            snf                            string
    DENIED                         denied                         string
    Encounter_reason               encounter_reason               string
    VISIT_STATUS                   visit_status                   string
    VISIT_TYPE_ECW                 visit_type_ecw                 string
    MEDICATION_RECONCILATION_FLAG  medication_reconcilation_flag  string
    POSCODE_DESCRIPTION            poscode_description            string
    PlaceOfService                 place_of_service               string
    Rehab                          rehab                          string
    Nursing_Home                   nursing_home                   string
    ClientID                       client_id                      int
    ClientName                     client_name                    string
    PracticeName                   practice_name                  string
    SOURCEID                       source_id                      int
    TargetCreatedDate              target_created_date            timestamp
    HashBytesSHA                   hash_bytes_sha                 binary
""",
)

ENCOUNTER_MEDICATION = table(
    "encounter_medication",
    partition_by="client_id",
    columns="""
    TRANSACTION_ID         transaction_id          bigint
    HIE_SOURCE_CODE        hie_source_code         int
    PRESCRIBER_NAME        prescriber_name         string
    RX_STATUS_CODE         rx_status_code          string
    HEALTHRECORDKEY        health_record_key       int
    HealthTokenID          health_token_id         binary
    DRUGDESCRIPTION        drug_description        string
    PRODUCTCODE            product_code            string
    PRODUCTCODEQUALIFIER   product_code_qualifier  string
    QUANTITY               quantity                string
    QUANTITYQUALIFIER      quantity_qualifier      string
    DOSAGEFORM             dosage_form             string
    STRENGTH               strength                string
    STRENGTHUNITS          strength_units          string
    STATUS                 status                  string
    DAYSSUPPLY             days_supply             string
    SUBSTITUTIONS          substitutions           string
    REFILLS                refills                 string
    DIRECTIONS             directions              string
    DIAGNOSISPRIMARY       diagnosis_primary       string
    DIAGNOSISPQUALIFIER    diagnosis_p_qualifier   string
    DIAGNOSISSECONDARY     diagnosis_secondary     string
    DIAGNOSISSQUALIFIER    diagnosis_s_qualifier   string
    LASTFILLDATE           last_fill_date          date
    WRITTENDATE            written_date            date
    SCHEDULED              scheduled               string
    DOSE                   dose                    string
    FREQUENCY              frequency               string
    DOSAGEFORMNAME         dosage_form_name        string
    ROUTE                  route                   string
    FORMULARY_STATUS       formulary_status        string
    SOURCE_CODE_ID         source_code_id          int
    MEDICATION_TYPE_CODE   medication_type_code    int
    MEDI_TYPE_OTH_DESC     medi_type_oth_desc      string
    REASON_FOR_MEDICATION  reason_for_medication   string
    MEDI_START_DATE        medi_start_date         date
    MEDI_END_DATE          medi_end_date           date
    REFILL_DATE            refill_date             date
    CREATED_DATE           created_date            timestamp
    UPDATED_DATE           updated_date            timestamp
    ROUTE_CODE             route_code              string
    ROUTE_CODE_QUALIFER    route_code_qualifer     string
    ID                     id                      int
    HOSPITALIZATION_ID     hospitalization_id      int
    NDC_CODE               ndc_code                string
    GenericName            generic_name            string
    UNITS                  units                   string
    SHAPE                  shape                   string
    COLOR                  color                   string
    DURATION               duration                int
    PHYSICIAN_NAME         physician_name          string
    HOSPITAL_NAME          hospital_name           string
    INSTRUCTION            instruction             string
    TYPE                   type                    string
    DAYS                   days                    string
    MED_COUNT              med_count               int
    EARLIEST_DATE          earliest_date           date
    ClientID               client_id               int
    ClientName             client_name             string
    HashBytesSHA           hash_bytes_sha          binary
    TargetCreatedDate      target_created_date     timestamp
""",
)

ENCOUNTER_PHYSICIAN_PROFILE = table(
    "encounter_physician_profile",
    partition_by="client_id",
    columns="""
    HospitalizationID  hospitalization_id   bigint
    HealthRecordKey    health_record_key    bigint
    HealthTokenID      health_token_id      binary
    ProviderNPI        provider_npi         string
    ProviderID         provider_id          bigint
    PhysicianType      physician_type       string
    FirstName          first_name           string
    MiddleInitial      middle_initial       string
    LastName           last_name            string
    ClientID           client_id            int
    ClientName         client_name          string
    TargetCreatedDate  target_created_date  timestamp
    HashbytesSHA       hash_bytes_sha       binary
""",
)

PARTITION_LAB_RESULTS = table(
    "partition_lab_results",
    partition_by="client_id",
    columns="""
    ClinicalResultType                    clinical_result_type                   string
    ORDER_ID                              order_id                               int
    PLACER_ENTITY_IDENTIFIER              placer_entity_identifier               string
    PLACER_NAMESPACE_ID                   placer_namespace_id                    string
    TRANSACTION_DATE                      transaction_date                       date
    ORDER_STATUS                          order_status                           string
    ORDER_CONTROL                         order_control                          string
    ORDER_EFFECTIVE_DATE                  order_effective_date                   date
    HOSPITALIZATION_ID                    hospitalization_id                     int
    FILLER_ENTITY_IDENTIFIER              filler_entity_identifier               string
    FILLER_NAMESPACE_ID                   filler_namespace_id                    string
    AccessionNumber                       accession_number                       string
    PHYSICIAN_ID                          physician_id                           int
    LABTEST_ID                            lab_test_id                            int
    LABTEST_TYPE_CODE                     lab_test_type_code                     string
    LABTEST_TYPE_OTHER                    lab_test_type_other                    string
    LABTEST_DATE                          lab_test_date                          date
    SOURCE_ENTRY                          source_entry                           string
    SPECIMEN_RECEIVED_DATE                specimen_received_date                 date
    SPECIMEN_SOURCE_NAME_OR_CODE          specimen_source_name_or_code           string
    OBSERVATION_SCHEDULE_DATE             observation_schedule_date              date
    OBSERVATION_DATE                      observation_date                       date
    OBSERVATION_COMMENT_SOURCE            observation_comment_source             string
    OBSERVATION_COMMENT                   observation_comment                    string
    LABTEST_TYPE_DESC                     lab_test_type_desc                     string
    LABTEST_CODING_SYSTEM_NAME            lab_test_coding_system_name            string
    SPECIMEN_ACTION_CODE                  specimen_action_code                   string
    COLLECTED_BY                          collected_by                           string
    TEST_STATUS                           test_status                            string
    SPECIMEN_SOURCE_TEXT                  specimen_source_text                   string
    ATTENDING_PHYSICIAN_ID                attending_physician_id                 int
    ORDERING_PHYSICIAN_ID                 ordering_physician_id                  int
    RADIOLOGIST_ID                        radiologist_id                         int
    LABTEST_PHYSICIAN_ID                  lab_test_physician_id                  int
    OBR_NOTES                             obr_notes                              string
    CPT_CODE                              cpt_code                               string
    LOINC_CODE                            loinc_code                             string
    LABTEST_RESULT_ID                     lab_test_result_id                     int
    LABTEST_CODE                          lab_test_code                          string
    LABTEST_CODE_OTHER                    lab_test_code_other                    string
    LABTEST_REASON                        lab_test_reason                        string
    LABTEST_RESULT_CODE                   lab_test_result_code                   string
    UNITS                                 units                                  string
    LABTEST_RESULT_DATE                   lab_test_result_date                   date
    LABTEST_REFERENCE_RANGE               lab_test_reference_range               string
    RESULT_STATUS                         result_status                          string
    LABTEST_RESULT_DESC                   lab_test_result_desc                   string
    ABNORMAL_TEST_TYPE                    abnormal_test_type                     string
    LABTEST_RESULT_VALUE                  lab_test_result_value                  string
    LABTEST_NOTES                         lab_test_notes                         string
    CREATED_BY                            created_by                             string
    CREATED_DATE                          created_date                           timestamp
    UPDATED_BY                            updated_by                             string
    UPDATED_DATE                          updated_date                           timestamp
    LABTEST_ALTERNATE_CODE                lab_test_alternate_code                string
    LABTEST_ALTERNATE_CODING_SYSTEM_NAME  lab_test_alternate_coding_system_name  string
    LABTEST_ALTERNATE_RESULT_DESC         lab_test_alternate_result_desc         string
    LABCOMPANY_ID                         lab_company_id                         int
    LAB_COMPANY_NAME                      lab_company_name                       string
    LABTEST_RESULT_CODING_SYSTEM_NAME     lab_test_result_coding_system_name     string
    HealthRecordKey                       health_record_key                      int
    HealthTokenID                         health_token_id                        binary
    ADMISSION_DATE                        admission_date                         date
    ClientID                              client_id                              int
    ClientName                            client_name                            string
    TargetCreatedDate                     target_created_date                    timestamp
    HashBytesSHA                          hash_bytes_sha                         binary
""",
)

REFERRALS = table(
    "referrals",
    partition_by="client_id",
    columns="""
    ClientName              client_name             string
    ClientID                client_id               int
    HealthTokenID           health_token_id         binary
    PROVIDER_FIRST_NAME     provider_first_name     string
    PROVIDER_LAST_NAME      provider_last_name      string
    NPI                     npi                     string
    REFERRAL_DATE           referral_date           date
    SPECIALITY              speciality              string
    Primary_Diagnosis_Code  primary_diagnosis_code  string
    REFERRAL_STATUS         referral_status         string
    CREATED_BY              created_by              string
    CREATED_DATE            created_date            timestamp
    UPDATED_BY              updated_by              string
    UPDATED_DATE            updated_date            timestamp
    REASON_FOR_REFERRAL     reason_for_referral     string
""",
)

SCREENING = table(
    "screening",
    partition_by="client_id",
    columns="""
    ClientName                             client_name                            string
    ClientID                               client_id                              int
    HealthTokenID                          health_token_id                        binary
    Documented_Date                        documented_date                        date
    Tobacco_use_screening_Done             tobacco_use_screening_done             string
    Tobacco_use_screening_code             tobacco_use_screening_code             string
    Tobacco_use_screening_code_system      tobacco_use_screening_code_system      string
    Smoking_Status                         smoking_status                         string
    Smoking_Status_Code                    smoking_status_code                    string
    Smoking_Status_Code_system             smoking_status_code_system             string
    Smoking_Cessation                      smoking_cessation                      string
    Smoking_Cessation_Code                 smoking_cessation_code                 string
    Smoking_Cessation_Code_system          smoking_cessation_code_system          string
    Alcohol_use_dependence                 alcohol_use_dependence                 string
    PHQ-9_Value                            phq_9_value                            string
    Mammography_Screening_Done             mammography_screening_done             string
    Mammography_Screening_Code             mammography_screening_code             string
    Mammography_Screening_Code_System      mammography_screening_code_system      string
    CT_Colonography_Performed              ct_colonography_performed              string
    CT_Colonography_Performed_Code         ct_colonography_performed_code         string
    CT_Colonography_Performed_Code_System  ct_colonography_performed_code_system  string
    Colonoscopy_Done                       colonoscopy_done                       string
    Colonoscopy_Code                       colonoscopy_code                       string
    Colonoscopy_Code_System                colonoscopy_code_system                string
    Flexible_Sigmoidoscopy_Done            flexible_sigmoidoscopy_done            string
    Flexible_Sigmoidoscopy_code            flexible_sigmoidoscopy_code            string
    Flexible_Sigmoidoscopy_code_System     flexible_sigmoidoscopy_code_system     string
    CREATED_BY                             created_by                             string
    CREATED_DATE                           created_date                           timestamp
    UPDATED_BY                             updated_by                             string
    UPDATED_DATE                           updated_date                           timestamp
""",
)

FAMILY_HISTORY = table(
    "family_history",
    partition_by="client_id",
    columns="""
    ClientName                 client_name                string
    ClientID                   client_id                  int
    HealthTokenID              health_token_id            binary
    RELATIONSHIP               relationship               string
    Genetic                    genetic                    string
    Gender                     gender                     string
    Full_Name_of_the_relation  full_name_of_the_relation  string
    DOB_of_the_Relation        dob_of_the_relation        date
    AGE_of_the_Relation        age_of_the_relation        string
    Status                     status                     string
    Cancer_History_Indicator   cancer_history_indicator   string
    Cancer_Condtion_Code       cancer_condtion_code       string
    CREATED_BY                 created_by                 string
    UPDATED_BY                 updated_by                 int
    CREATION_DATE              creation_date              timestamp
    UPDATION_DATE              updation_date              timestamp
""",
)

PAIN_SCALE = table(
    "pain_scale",
    partition_by="client_id",
    columns="""
    ClientName                             client_name                            string
    ClientID                               client_id                              int
    HealthTokenID                          health_token_id                        binary
    Pain_Scale                             pain_scale                             string
    FOLLOWUP_FOR_PAIN                      followup_for_pain                      string
    PLAN_OF_CARE_DOCUMENTED_FOR_PAIN       plan_of_care_documented_for_pain       string
    PLAN_OF_CARE_DOCUMENTED_FOR_PAIN_DATE  plan_of_care_documented_for_pain_date  string
    ASSESSMENT_NAME                        assessment_name                        string
    PAIN_Documented_Date                   pain_documented_date                   date
    CREATED_BY                             created_by                             string
    CREATED_DATE                           created_date                           timestamp
    UPDATED_BY                             updated_by                             string
    UPDATED_DATE                           updated_date                           timestamp
""",
)

TABLES = (ENCOUNTER_DETAILS, ENCOUNTER_MEDICATION, ENCOUNTER_PHYSICIAN_PROFILE, PARTITION_LAB_RESULTS, REFERRALS, SCREENING, FAMILY_HISTORY, PAIN_SCALE,)
