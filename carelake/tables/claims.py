"""Medical and pharmacy claims, diagnoses and cancer care episodes.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

FACT_MEDICAL_CLAIMS = table(
    "fact_medical_claims",
    partition_by="client_id",
    columns="""
    ID                    id                      int
    ClaimKey              claim_key               bigint
    LineNumber            line_number             int
    ClaimStatus           claim_status            string
    ClaimType             claim_type              string
    HealthTokenID         health_token_id         binary
    HealthRecordKey       health_record_key       int
    PharmacyFlag          pharmacy_flag           string
    LOB                   lob                     string
    Region                region                  string
    Client                client                  string
    Product               product                 string
    Unit                  unit                    string
    ServiceFromDate       service_from_date       date
    ServiceToDate         service_to_date         date
    AdmitionDate          admition_date           date
    DischargeDate         discharge_date          date
    PaidDate              paid_date               date
    BillAmount            bill_amount             decimal(18,4)
    PaidAmount            paid_amount             decimal(18,4)
    LocationCode          location_code           string
    BillClassID           bill_class_id           int
    Diag1                 diag1                   string
    DiagDesc1             diag_desc1              string
    DiagGroupDesc1        diag_group_desc1        string
    ICDVersion1           icd_version1            string
    Diag2                 diag2                   string
    DiagDesc2             diag_desc2              string
    DiagGroupDesc2        diag_group_desc2        string
    ICDVersion2           icd_version2            string
    Diag3                 diag3                   string
    DiagDesc3             diag_desc3              string
    DiagGroupDesc3        diag_group_desc3        string
    ICDVersion3           icd_version3            string
    Diag4                 diag4                   string
    DiagDesc4             diag_desc4              string
    DiagGroupDesc4        diag_group_desc4        string
    ICDVersion4           icd_version4            string
    DRG_Code              drg_code                string
    Type                  type                    string
    MS-DRG | MS_DRG       ms_drg_title            string
    RevenueCode           revenue_code            string
    RevenueDESCRIPTION    revenue_description     string
    ProcedureCode         procedure_code          string
    CodeType              code_type               string
    DescriptioncodeDesc   description_code_desc   string
    CodeModifier          code_modifier           string
    Pat_Discharge         pat_discharge           string
    ParticipatingFlag     participating_flag      string
    RenderingProviderNPI  rendering_provider_npi  string
    RenderingProviderID   rendering_provider_id   bigint
    RenderingFacilityNPI  rendering_facility_npi  string
    RenderingFacilityID   rendering_facility_id   bigint
    ReferringProviderNPI  referring_provider_npi  string
    ReferringProviderID   referring_provider_id   bigint
    PCP                   pcp                     string
    PCPName               pcp_name                string
    TIN                   tin                     string
    PracticeName          practice_name           string
    MainCategory          main_category           string
    ClientID              client_id               int
    ClientName            client_name             string
    SourceID              source_id               int
    TargetCreatedDate     target_created_date     timestamp
    HashBytesSHA          hash_bytes_sha          binary
""",
)

FACT_PHARMACY_CLAIMS = table(
    "fact_pharmacy_claims",
    partition_by="client_id",
    columns="""
    RxNumber            rx_number              string
    NABP                nabp                   string
    PharmacyName        pharmacy_name          string
    MailOrderFlag       mail_order_flag        string
    PrescriberNPI       prescriber_npi         string
    PrescriberID        prescriber_id          bigint
    DispenseDate        dispense_date          string
    PaidDate            paid_date              string
    NDCCode             ndc_code               string
    GPI                 gpi                    string
    AHFS                ahfs                   string
    Supply              supply                 string
    Qty                 qty                    string
    Copay               copay                  string
    PaidAmount          paid_amount            string
    RxClaimID           rx_claim_id            string
    PolicyNumber        policy_number          string
    PlanID              plan_id                string
    DispensAsWritten    dispens_as_written     string
    CMSClaimID          cms_claim_id           int
    ClaimStatus         claim_status           string
    Comments            comments               string
    BilledDate          billed_date            string
    BilledAmount        billed_amount          decimal(18,4)
    HealthPlanID        health_plan_id         string
    BrandGEN            brand_gen              string
    DrugName            drug_name              string
    BrandOrGenericName  brand_or_generic_name  string
    NDCStrength         ndc_strength           string
    MarketStatus        market_status          string
    LineOfBusiness      line_of_business       string
    Strength            strength               string
    Region              region                 string
    ClientID            client_id              int
    ClientName          client_name            string
    HealthRecordKey     health_record_key      int
    HealthTokenID       health_token_id        binary
    PracticeName        practice_name          string
    SourceID            source_id              int
    TargetCreatedDate   target_created_date    timestamp
    HashBytesSHA        hash_bytes_sha         binary
""",
)

CLAIM_DIAGNOSIS = table(
    "claim_diagnosis",
    partition_by="client_id",
    columns="""
    ClaimKey           claim_key            bigint
    DiagIdentifier     diag_identifier      string
    DiagCode           diag_code            string
    DiagDesc           diag_desc            string
    DiagGroupDesc      diag_group_desc      string
    ICDVersion         icd_version          string
    HealthRecordKey    health_record_key    bigint
    HealthTokenID      health_token_id      binary
    ClientID           client_id            int
    ClientName         client_name          string
    TargetCreatedDate  target_created_date  timestamp
    HashBytesSHA       hash_bytes_sha       binary
""",
)

DIM_DX_GROUP = table(
    "dim_dx_group",
    partition_by=None,
    columns="""
    Dx_Group_ID    dx_group_id    int
    Dx_Group_Desc  dx_group_desc  string
""",
)

EPISODES = table(
    "episodes",
    partition_by="client_id",
    columns="""
    ID                 id                   int
    BEN_HICN           ben_hicn             string
    HealthRecordKey    health_record_key    bigint
    HealthTokenID      health_token_id      binary
    DOD                dod                  date
    EP_ID              ep_id                bigint
    EP_BEG             ep_beg               date
    EP_END             ep_end               date
    EP_LENGTH          ep_length            string
    CANCER_TYPE        cancer_type          string
    RECON_ELIG         recon_elig           string
    DUAL_PTD_LIS       dual_ptd_lis         string
    INST               inst                 string
    RADIATION          radiation            string
    HCC_GRP            hcc_grp              string
    HRR_REL_COST       hrr_rel_cost         decimal(18,4)
    SURGERY            surgery              string
    CLINICAL_TRIAL     clinical_trial       string
    BMT                bmt                  string
    CLEAN_PD           clean_pd             string
    PTD_CHEMO          ptd_chemo            string
    ACTUAL_EXP         actual_exp           decimal(18,4)
    BASELINE_PRICE     baseline_price       decimal(18,4)
    EXPERIENCE_ADJ     experience_adj       decimal(18,4)
    ACTUAL_EXP_UNADJ   actual_exp_unadj     string
    CAST_SENS_PROS     cast_sens_pros       string
    LOW_RISK_BLAD      low_risk_blad        string
    ClientID           client_id            int
    ClientName         client_name          string
    TargetCreatedDate  target_created_date  timestamp
    HashBytesSHA       hash_bytes_sha       binary
""",
)

TABLES = (FACT_MEDICAL_CLAIMS, FACT_PHARMACY_CLAIMS, CLAIM_DIAGNOSIS, DIM_DX_GROUP, EPISODES,)
