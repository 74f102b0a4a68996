from collections import Counter

import pytest

from carelake.spec import mapping_spec, spark_type, table
from carelake.tables import ALL_TABLES, EXTRACTS, get_spec


def test_all_tables_declared():
    assert len(ALL_TABLES) == 48
    assert sum(len(t.columns) for t in ALL_TABLES.values()) == 1094
    assert sum(1 for t in ALL_TABLES.values() if t.partition_by == "client_id") == 45
    unpartitioned = sorted(n for n, t in ALL_TABLES.items() if t.partition_by is None)
    assert unpartitioned == ["dim_dx_group", "heat_map", "heat_map_no_biomarker"]


def test_declared_type_counts():
    counts = Counter(c.type_name for t in ALL_TABLES.values() for c in t.columns)
    assert counts == {
        "string": 695, "int": 142, "date": 82, "binary": 71, "timestamp": 50,
        "bigint": 37, "decimal(18,4)": 14, "smallint": 2, "float": 1,
    }


def test_extracts_have_specs():
    for name in EXTRACTS:
        assert get_spec(name).name == name


def test_header_with_blank_kept():
    spec = get_spec("cancer_patient_count_data_lake")
    assert "ICD10 Code" in spec.sources


def test_status_table_keeps_string_tenant():
    spec = get_spec("data_lake_load_incremental_status")
    assert spec.column("client_id").type_name == "string"
    assert spec.column("ocm_yn").source == "OCM_(Y/N)"


def test_unknown_type_names_column():
    with pytest.raises(ValueError, match="blob_col"):
        spark_type("blob", "blob_col")


def test_mapping_lengths_must_match():
    with pytest.raises(ValueError, match="2 source headers but 1 targets"):
        mapping_spec("m", ["a", "b"], [("a", "int")])


def test_illegal_and_duplicate_names():
    with pytest.raises(ValueError, match="illegal column name"):
        table("t", "A  bad-name  int", partition_by=None)
    with pytest.raises(ValueError, match="declared twice"):
        table("t", "A a int\nB a int", partition_by=None)
    with pytest.raises(ValueError, match="partition column"):
        table("t", "A a int")


def test_ddl_renders_types():
    ddl = get_spec("dim_dx_group").ddl_columns()
    assert ddl == "`dx_group_id` int, `dx_group_desc` string"
