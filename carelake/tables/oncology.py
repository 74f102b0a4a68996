"""Oncology staging, scores and patient counts.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

CANCER_STAGING = table(
    "cancer_staging",
    partition_by="client_id",
    columns="""
    ClientName               client_name              string
    ClientID                 client_id                int
    HealthTokenID            health_token_id          binary
    DIAGNOSISID              diagnosis_id             string
    DIAGNOSISCODE            diagnosis_code           string
    DIAGNOSISCODESYS         diagnosis_code_sys       string
    DIAGNOSISDATE            diagnosis_date           string
    STAGE                    stage                    string
    Staging_Documented_Date  staging_documented_date  date
    T                        t                        string
    N                        n                        string
    M                        m                        string
    Tumor_Grade              tumor_grade              string
    Morphology               morphology               string
    CLINICAL_STATUS          clinical_status          string
    Biomarker                biomarker                string
    Test_Result              test_result              string
    Result_Date              result_date              date
    CREATED_BY               created_by               string
    CREATED_DATE             created_date             timestamp
    UPDATED_BY               updated_by               string
    UPDATED_DATE             updated_date             timestamp
""",
)

ECOG_SCORE = table(
    "ecog_score",
    partition_by="client_id",
    columns="""
    ClientName            client_name           string
    ClientID              client_id             int
    HealthTokenID         health_token_id       binary
    ECOG_SCORE            ecog_score            string
    ECOG_Documented_Date  ecog_documented_date  date
    CREATED_BY            created_by            string
    CREATED_DATE          created_date          timestamp
    UPDATED_BY            updated_by            string
    UPDATED_DATE          updated_date          timestamp
""",
)

CANCER_PATIENT_COUNT_DATA_LAKE = table(
    "cancer_patient_count_data_lake",
    partition_by="client_id",
    columns="""
    ClientID       client_id        int
    ClientName     client_name      string
    HealthTokenID  health_token_id  binary
    DiagCode       diag_code        string
    DiagGroupDesc  diag_group_desc  string
    CancerBundle   cancer_bundle    string
    ICD10 Code     icd10_code       string
    zip            zip              string
""",
)

HEAT_MAP = table(
    "heat_map",
    partition_by=None,
    columns="""
    ClientName     client_name      string
    HealthTokenID  health_token_id  binary
    zip            zip              string
    CanerType      caner_type       string
    Biomarker      biomarker        string
    Test_Result    test_result      string
    BIOMARKER_ID   biomarker_id     int
""",
)

HEAT_MAP_NO_BIOMARKER = table(
    "heat_map_no_biomarker",
    partition_by=None,
    columns="""
    ClientName     client_name      string
    HealthTokenID  health_token_id  binary
    zip            zip              string
    city           city             string
    STATE          state            string
    CancerType     cancer_type      string
    ClientType     client_type      string
""",
)

TABLES = (CANCER_STAGING, ECOG_SCORE, CANCER_PATIENT_COUNT_DATA_LAKE, HEAT_MAP, HEAT_MAP_NO_BIOMARKER,)
