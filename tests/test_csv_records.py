"""CSV extracts whose quoted fields hold line breaks, read in stretches of a few bytes."""

import csv
import os
import random

import pytest

from carelake.operators.warehouse import session_conf
from carelake.sources.extract import read_csv_extract
from extract_files import write_csv


def write_rows(path, header, rows, line_end):
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator=line_end)
        out.writerow(header)
        out.writerows(rows)


@pytest.mark.parametrize("stretch", ["40", "1000", "134217728"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_record_survives_any_cut(spark, scratch, stretch, line_end):
    rng = random.Random(4)
    header = ["ID", "Notes, all", "Name"]
    parts = ['x', 'say "hi"', "a,b", "\n", "\n\n", "Ärzte", " ", "007", '"', "long " * 30]
    files = [[[str(100 * f + i), "".join(rng.choices(parts, k=rng.randrange(5))), rng.choice(parts[:3])]
              for i in range(40)] for f in range(3)]
    os.makedirs(f"{scratch}/in.csv")
    for f, rows in enumerate(files):
        write_rows(f"{scratch}/in.csv/{f}.csv", header, rows, line_end)
    with session_conf(spark, "spark.sql.files.maxPartitionBytes", stretch), \
            session_conf(spark, "spark.sql.files.openCostInBytes", "1"):
        got = read_csv_extract(spark, f"{scratch}/in.csv")
        assert got.columns == header
        found = sorted(tuple(v or "" for v in r) for r in got.collect())
    assert found == sorted(tuple(r) for rows in files for r in rows)


def test_unclosed_quote_and_other_header_are_errors(spark, scratch):
    with pytest.raises(ValueError, match="never closed"):
        read_csv_extract(spark, write_csv(f"{scratch}/open.csv", 'a,b\n1,"x\n2,y\n'))
    os.makedirs(f"{scratch}/two.csv")
    write_csv(f"{scratch}/two.csv/1.csv", 'a,b\n1,"x\ny"\n')
    write_csv(f"{scratch}/two.csv/2.csv", "b,a\n1,2\n")
    with pytest.raises(Exception, match="header differs"):
        read_csv_extract(spark, f"{scratch}/two.csv").collect()
