"""Member demographics and memberships.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

BENEFICIARY_DETAILS = table(
    "beneficiary_details",
    partition_by="client_id",
    columns="""
    HealthTokenID            health_token_id          binary
    healthrecordkey          health_record_key        int
    MEDICARE                 medicare                 string
    dob                      dob                      date
    ssn                      ssn                      string
    mothers_maiden_name      mothers_maiden_name      string
    streetaddress1           street_address1          string
    streetaddress2           street_address2          string
    city                     city                     string
    STATE                    state                    string
    zip                      zip                      string
    phone_home               phone_home               string
    phone_work               phone_work               string
    PHONE_MOBILE             phone_mobile             string
    email                    email                    string
    FAX                      fax                      string
    lastname                 last_name                string
    firstname                first_name               string
    middleinitials           middle_initials          string
    sex                      sex                      string
    marital_status           marital_status           string
    nationality              nationality              string
    title                    title                    string
    BIRTH_PLACE              birth_place              string
    PRIMARY_LANGUAGE         primary_language         string
    SECONDARY_LANGUAGE       secondary_language       string
    ALIAS                    alias                    string
    ALERT_DESC               alert_desc               string
    RACE_DESCRIPTION         race_description         string
    Age                      age                      smallint
    region_id                region_id                int
    Opt_In                   opt_in                   string
    PATIENT_DEATH_INDICATOR  patient_death_indicator  string
    PATIENT_DEATH_DATE       patient_death_date       date
    BENEFICIARY_STATUS       beneficiary_status       string
    BENE_MDCR_STUS_CD        bene_mdcr_stus_cd        string
    CREATED_BY               created_by               string
    CREATED_DATE             created_date             timestamp
    UPDATED_BY               updated_by               string
    UPDATED_DATE             updated_date             timestamp
    RegionName               region_name              string
    PROGRAM_ID               program_id               int
    PROGRAM_NAME             program_name             string
    Consent_from_date        consent_from_date        date
    Consent_to_date          consent_to_date          date
    ContactStatus            contact_status           string
    PREVIOUS_HRK             previous_hrk             int
    ETHNICITY                ethnicity                string
    ETHNICITY_CODE           ethnicity_code           string
    clientID                 client_id                int
    ClientName               client_name              string
    TargetCreatedDate        target_created_date      timestamp
    HashBytesSHA             hash_bytes_sha           binary
    DFirstName               d_first_name             string
    DLastName                d_last_name              string
    DMemberID                d_member_id              string
""",
)

PATIENT_ACCOUNT = table(
    "patient_account",
    partition_by="client_id",
    columns="""
    HealthTokenID      health_token_id      binary
    HealthRecordKey    health_record_key    bigint
    SubGroupID         sub_group_id         int
    SubGroupName       sub_group_name       string
    ClientID           client_id            int
    ClientName         client_name          string
    TargetCreatedDate  target_created_date  timestamp
    HashbytesSHA       hash_bytes_sha       binary
""",
)

TABLES = (BENEFICIARY_DETAILS, PATIENT_ACCOUNT,)
