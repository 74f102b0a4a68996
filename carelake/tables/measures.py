"""Quality-measure inputs.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

MEASURE_BMI_CODE = table(
    "measure_bmi_code",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    BMI                  bmi                    string
    BMIDATE              bmi_date               date
    Follow_up            follow_up              string
    HIE_SOURCE_CODE      hie_source_code        string
    Weight               weight                 string
    Height               height                 string
    WEIGHT_UNITS         weight_units           string
    HEIGHT_UNITS         height_units           string
    ClientID             client_id              int
    ClientName           client_name            string
    HealthTokenID        health_token_id        binary
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RENDERING_NPI        rendering_npi          string
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_CVX_CODE = table(
    "measure_cvx_code",
    partition_by="client_id",
    columns="""
    ID                      id                       int
    HEALTHRECORDKEY         health_record_key        int
    IMMUNIZATION_CODE       immunization_code        string
    IMMUNIZATION_DESC       immunization_desc        string
    FromDate                from_date                date
    TODATE                  to_date                  date
    IMMUNIZATION_STARTDATE  immunization_start_date  date
    IMMUNIZATION_ENDDATE    immunization_end_date    date
    HIE_SOURCE_CODE         hie_source_code          string
    ClientID                client_id                int
    ClientName              client_name              string
    HealthTokenID           health_token_id          binary
    TargetCreatedDate       target_created_date      timestamp
    HashBytesSHA            hash_bytes_sha           binary
""",
)

MEASURE_HEALTH_TRACKER_HBA1C_CODE = table(
    "measure_health_tracker_hba1c_code",
    partition_by="client_id",
    columns="""
    id                    id                     int
    HEALTHRECORDKEY       health_record_key      int
    LABTEST_RESULT_DATE   labtest_result_date    date
    LABTEST_RESULT_VALUE  labtest_result_value   string
    hie_source_code       hie_source_code        string
    CODE                  code                   string
    FollowUPFlag          follow_up_flag         string
    ClientID              client_id              int
    ClientName            client_name            string
    HealthTokenID         health_token_id        binary
    TargetCreatedDate     target_created_date    timestamp
    HashBytesSHA          hash_bytes_sha         binary
    RENDERING_NPI         rendering_npi          string
    RenderingProviderID   rendering_provider_id  bigint
""",
)

MEASURE_HEALTH_TRACKER_LDLC_CODE = table(
    "measure_health_tracker_ldlc_code",
    partition_by="client_id",
    columns="""
    id                    id                     int
    HEALTHRECORDKEY       health_record_key      int
    labtest_result_date   lab_test_result_date   date
    LABTEST_RESULT_VALUE  lab_test_result_value  smallint
    hie_source_code       hie_source_code        string
    code                  code                   string
    ClientID              client_id              int
    ClientName            client_name            string
    HealthTokenID         health_token_id        binary
    TargetCreatedDate     target_created_date    timestamp
    HashBytesSHA          hash_bytes_sha         binary
    RENDERING_NPI         rendering_npi          string
    RenderingProviderID   rendering_provider_id  bigint
""",
)

MEASURE_HIGH_BP_CODE = table(
    "measure_high_bp_code",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    SYSTOLIC             systolic               string
    DIASTOLIC            diastolic              string
    BPDATE               bp_date                date
    HIE_SOURCE_CODE      hie_source_code        string
    Followupflag         follow_up_flag         string
    HealthTokenID        health_token_id        binary
    ClientID             client_id              int
    ClientName           client_name            string
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RENDERING_NPI        rendering_npi          string
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_HIGH_BP_CODE_BCP = table(
    "measure_high_bp_code_bcp",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    SYSTOLIC             systolic               string
    DIASTOLIC            diastolic              string
    BPDATE               bp_date                date
    HIE_SOURCE_CODE      hie_source_code        string
    Followupflag         follow_up_flag         string
    HealthTokenID        health_token_id        binary
    ClientID             client_id              int
    ClientName           client_name            string
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RENDERING_NPI        rendering_npi          string
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_ICD_CODE = table(
    "measure_icd_code",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    DXCODE               dx_code                string
    DXDESCR              dx_descr               string
    V_DATE               v_date                 date
    Rendering_NPI        rendering_npi          string
    Rendering_FirstName  rendering_first_name   string
    Rendering_LastName   rendering_last_name    string
    DIAGNOSIS_DATE       diagnosis_date         date
    TO_DATE              to_date                date
    HIE_SOURCE_CODE      hie_source_code        string
    isParentdiag         is_parent_diag         string
    ADDED_DATE           added_date             date
    ClientID             client_id              int
    ClientName           client_name            string
    HealthTokenID        health_token_id        binary
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_ICD_CODE_BCP = table(
    "measure_icd_code_bcp",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    DXCODE               dx_code                string
    DXDESCR              dx_descr               string
    V_DATE               v_date                 date
    Rendering_NPI        rendering_npi          string
    Rendering_FirstName  rendering_first_name   string
    Rendering_LastName   rendering_last_name    string
    DIAGNOSIS_DATE       diagnosis_date         date
    TO_DATE              to_date                date
    HIE_SOURCE_CODE      hie_source_code        string
    isParentdiag         is_parent_diag         string
    ADDED_DATE           added_date             date
    ClientID             client_id              int
    ClientName           client_name            string
    HealthTokenID        health_token_id        binary
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_NDC_CODE = table(
    "measure_ndc_code",
    partition_by="client_id",
    columns="""
    id                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    Dispense_DATE        dispense_date          date
    Med_START_DATE       med_start_date         date
    Med_End_Date         med_end_date           date
    Dispense_USE         dispense_use           string
    NDC                  ndc                    string
    rxn                  rxn                    string
    CODE_DESC            code_desc              string
    HIE_SOURCE_CODE      hie_source_code        string
    supply               supply                 string
    Quantity             quantity               string
    ClientID             client_id              int
    ClientName           client_name            string
    HealthTokenID        health_token_id        binary
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RENDERING_NPI        rendering_npi          string
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_POS_CODE = table(
    "measure_pos_code",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    POS                  pos                    string
    DESCR                descr                  string
    ServiceFromDate      service_from_date      date
    ServiceToDate        service_to_date        date
    HIE_SOURCE_CODE      hie_source_code        string
    CLAIMTYPE            claim_type             string
    ClientID             client_id              int
    ClientName           client_name            string
    HealthTokenID        health_token_id        binary
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RENDERING_NPI        rendering_npi          string
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_SNOMED_CODE = table(
    "measure_snomed_code",
    partition_by="client_id",
    columns="""
    ID                      id                        int
    HEALTHRECORDKEY         health_record_key         int
    SNOMED                  snomed                    string
    SNOMED_desc             snomed_desc               string
    V_DATE                  v_date                    date
    TO_DATE                 to_date                   date
    SNOMED_STARTDATE        snomed_start_date         date
    SNOMED_ENDDATE          snomed_end_date           date
    HIE_SOURCE_CODE         hie_source_code           string
    RENDERING_NPI           rendering_npi             string
    OBSERVATIONCODE         observation_code          string
    OBSERVATIONCODESYSTEM   observation_code_system   string
    OBSERVATIONDISPLAYNAME  observation_display_name  string
    ADDED_DATE              added_date                date
    ISPARENTDIAG            is_parent_diag            string
    ClientID                client_id                 int
    ClientName              client_name               string
    HealthTokenID           health_token_id           binary
    TargetCreatedDate       target_created_date       timestamp
    HashBytesSHA            hash_bytes_sha            binary
    RenderingProviderID     rendering_provider_id     bigint
""",
)

MEASURE_SVC_CODE = table(
    "measure_svc_code",
    partition_by="client_id",
    columns="""
    HEALTHRECORDKEY        health_record_key        int
    SVCCODE                svc_code                 string
    SVCDESCR               svc_descr                string
    SERVICEFROMDATE        service_from_date        date
    SERVICETODATE          service_to_date          date
    HIE_SOURCE_CODE        hie_source_code          string
    DOB                    dob                      date
    CLAIMKEY               claim_key                int
    _billclasskey          bill_class_key           string
    Modifier               modifier                 string
    CPT_Modifier           cpt_modifier             string
    Rendering_NPI          rendering_npi            string
    OBSERVATIONCODE        observation_code         string
    OBSERVATIONCODESYSTEM  observation_code_system  string
    ClientID               client_id                int
    ClientName             client_name              string
    HealthTokenID          health_token_id          binary
    TargetCreatedDate      target_created_date      timestamp
    HashBytesSHA           hash_bytes_sha           binary
    RenderingProviderID    rendering_provider_id    bigint
""",
)

MEASURE_TRANSFER_CODE = table(
    "measure_transfer_code",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    DISCHARGEDATE        discharge_date         date
    ADMISSIONTYPEID      admission_type_id      string
    DESCRIPTION          description            string
    HIE_SOURCE_CODE      hie_source_code        string
    ClientID             client_id              int
    ClientName           client_name            string
    HealthTokenID        health_token_id        binary
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RENDERING_NPI        rendering_npi          string
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_UBREV_CODE = table(
    "measure_ubrev_code",
    partition_by="client_id",
    columns="""
    ID                   id                     int
    HEALTHRECORDKEY      health_record_key      int
    CODE                 code                   string
    DESCR                descr                  string
    ADMISSION_DATE       admission_date         date
    DISCHARGE_DATE       discharge_date         date
    HIE_SOURCE_CODE      hie_source_code        string
    DOB                  dob                    date
    CLAIMKEY             claim_key              int
    BILLCLASSID          bill_class_id          int
    claim_type           claim_type             string
    RENDERING_NPI        rendering_npi          string
    RENDERING_FIRSTNAME  rendering_first_name   string
    RENDERING_LASTNAME   rendering_last_name    string
    PAT_DISCHARGE        pat_discharge          string
    ClientID             client_id              int
    ClientName           client_name            string
    HealthTokenID        health_token_id        binary
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    RenderingProviderID  rendering_provider_id  bigint
""",
)

MEASURE_UBTOB_CODE = table(
    "measure_ubtob_code",
    partition_by="client_id",
    columns="""
    ID                    id                      int
    HEALTHRECORDKEY       health_record_key       int
    CODE                  code                    string
    DESCR                 descr                   string
    ServiceFromDate       service_from_date       date
    ServiceToDate         service_to_date         date
    HIE_SOURCE_CODE       hie_source_code         string
    CLAIMKEY              claim_key               int
    CLAIMTYPE             claim_type              string
    PAT_DISCHARGE         pat_discharge           string
    ClientID              client_id               int
    ClientName            client_name             string
    HealthTokenID         health_token_id         binary
    TargetedCreatedDate   targeted_created_date   timestamp
    HashBytesSHA          hash_bytes_sha          binary
    RENDERING_NPI         rendering_npi           string
    RenederingProviderID  renedering_provider_id  bigint
""",
)

TABLES = (MEASURE_BMI_CODE, MEASURE_CVX_CODE, MEASURE_HEALTH_TRACKER_HBA1C_CODE, MEASURE_HEALTH_TRACKER_LDLC_CODE, MEASURE_HIGH_BP_CODE, MEASURE_HIGH_BP_CODE_BCP, MEASURE_ICD_CODE, MEASURE_ICD_CODE_BCP, MEASURE_NDC_CODE, MEASURE_POS_CODE, MEASURE_SNOMED_CODE, MEASURE_SVC_CODE, MEASURE_TRANSFER_CODE, MEASURE_UBREV_CODE, MEASURE_UBTOB_CODE,)
