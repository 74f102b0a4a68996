"""Providers, practices and facilities.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

PROVIDER = table(
    "provider",
    partition_by="client_id",
    columns="""
    ProviderKey            provider_key             bigint
    TargetProviderID       target_provider_id       bigint
    FirstName              first_name               string
    LastName               last_name                string
    NationalProviderID     national_provider_id     string
    SpecialityDesc         speciality_desc          string
    ProviderAddress        provider_address         string
    ProviderCity           provider_city            string
    ProviderState          provider_state           string
    ProviderZip            provider_zip             string
    ProviderContactNumber  provider_contact_number  string
    BHspecialty            bhs_pecialty             string
    Credentials            credentials              string
    PrimarySpecialty       primary_specialty        string
    MasterSpecialty        master_specialty         string
    ProviderDerivedFrom    provider_derived_from    string
    ClientID               client_id                int
    ClientName             client_name              string
    TargetCreatedDate      target_created_date      timestamp
    HashbytesSHA           hash_bytes_sha           binary
""",
)

DIM_PROVIDER = table(
    "dim_provider",
    partition_by="client_id",
    columns="""
    ProviderKey         provider_key          bigint
    ProviderTokenID     provider_token_id     binary
    FirstName           first_name            string
    LastName            last_name             string
    NationalProviderID  national_provider_id  string
    SpecialityDesc      speciality_desc       string
    Address1            address1              string
    City                city                  string
    State               state                 string
    Zip                 zip                   string
    ContactNumber       contact_number        string
    BHspecialty         bh_specialty          string
    ClientID            client_id             int
    ClientName          client_name           string
    TargetCreatedDate   target_created_date   timestamp
    HashbytesSHA        hash_bytes_sha        binary
    DFirstName          d_first_name          string
    DLastName           d_last_name           string
    DNPI                dnpi                  string
""",
)

PRACTICE = table(
    "practice",
    partition_by="client_id",
    columns="""
    TargetPracticeID     target_practice_id     bigint
    SourcePracticeID     source_practice_id     bigint
    FedTaxID             fed_tax_id             string
    PracticeName         practice_name          string
    PracticeAddress      practice_address       string
    PracticeStateName    practice_state_name    string
    PracticeCity         practice_city          string
    PracticeZip          practice_zip           string
    PracticeContact      practice_contact       string
    PracticeBillingName  practice_billing_name  string
    GroupNPI             group_npi              string
    ClientID             client_id              int
    ClientName           client_name            string
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
""",
)

PRACTICE_PROVIDER = table(
    "practice_provider",
    partition_by="client_id",
    columns="""
    ProviderNPI        provider_npi         string
    TargetProviderID   target_provider_id   bigint
    GroupNPI           group_npi            string
    TargetPracticeID   target_practice_id   bigint
    SubGroupID         sub_group_id         bigint
    SegmentType        segment_type         int
    ClientID           client_id            int
    ClientName         client_name          string
    TargetCreatedDate  target_created_date  timestamp
    HashBytesSHA       hash_bytes_sha       binary
""",
)

FACILITY = table(
    "facility",
    partition_by="client_id",
    columns="""
    TargetFacilityID     target_facility_id     bigint
    SourceFacilityID     source_facility_id     int
    FacilityName         facility_name          string
    FacilityAddress      facility_address       string
    FacilityCity         facility_city          string
    FacilityStateName    facility_state_name    string
    FacilityZip          facility_zip           string
    FacilityContact      facility_contact       string
    GroupNPI             group_npi              string
    FacilityType         facility_type          int
    PracticeName         practice_name          string
    ClientID             client_id              int
    ClientName           client_name            string
    TargetCreatedDate    target_created_date    timestamp
    HashBytesSHA         hash_bytes_sha         binary
    FacilityDerivedFrom  facility_derived_from  string
""",
)

TABLES = (PROVIDER, DIM_PROVIDER, PRACTICE, PRACTICE_PROVIDER, FACILITY,)
