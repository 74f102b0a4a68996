from carelake.__main__ import main


def test_tables_lists_every_spec(capsys):
    assert main(["tables"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 48
    assert "dim_dx_group\t2\t-" in lines


def test_load_command(spark, sf001, scratch, capsys):
    assert main(["load", "provider", f"{sf001}/provider.parquet", f"{scratch}/wh", "--database", "cli_test"]) == 0
    assert "provider: 50 rows" in capsys.readouterr().out
    assert main(["load", "provider", f"{sf001}/provider.parquet", f"{scratch}/wh", "--database", "cli_test",
                 "--replace-tenants"]) == 0
    assert "provider: 50 rows" in capsys.readouterr().out
