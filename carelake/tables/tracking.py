"""Load tracking.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

DATA_LAKE_LOAD_INCREMENTAL_STATUS = table(
    "data_lake_load_incremental_status",
    partition_by="client_id",
    columns="""
    ClientNumber        client_number       int
    Client_ID           client_id           string
    Client_Name         client_name         string
    Client_Type         client_type         string
    State               state               string
    OCM_(Y/N) | OCM_Y_N ocm_yn              string
    SourceFrom          source_from         string
    Frequency           frequency           string
    Satus_for_December  satus_for_december  string
    Load_Status         load_status         date
    Member_Count        member_count        float
    Claims              claims              string
    Clinical            clinical            string
    Masters             masters             string
    Measures            measures            string
    Oncology            oncology            string
    Comments            comments            string
    Source              source              string
    RowID               row_id              int
""",
)

DATALAKE_LOAD_RUNNING_TOTAL = table(
    "datalake_load_running_total",
    partition_by="client_id",
    columns="""
    clientID      client_id      int
    clientName    client_name    string
    YR            yr             int
    MTH           mth            int
    RunningTotal  running_total  int
""",
)

TABLES = (DATA_LAKE_LOAD_INCREMENTAL_STATUS, DATALAKE_LOAD_RUNNING_TOTAL,)
