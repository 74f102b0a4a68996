"""Reloads and arriving files: stopped at any point, they neither lose nor double rows."""

import os

import pytest
from pyspark.sql import functions as F

from carelake.operators import arrivals
from carelake.operators.arrivals import FileLedger, append_new_files
from carelake.operators.warehouse import Warehouse, load_table
from carelake.tables import get_spec
from extract_files import write_csv

REFERRALS = get_spec("referrals")


def tenants(table):
    rows = {}
    for r in table.collect():
        rows.setdefault(r["client_id"], []).append(r["npi"])
    return {k: sorted(v) for k, v in rows.items()}


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_stopped_reload_leaves_tenants_whole(spark, scratch, monkeypatch, stop_after):
    # Made-up referral rows: the newer extract replaces tenants 7, 8 and the NULL tenant, and adds 6.
    old = write_csv(f"{scratch}/old.csv", "ClientID,NPI\n7,1\n7,1\n8,2\n9,3\n,4\n")
    new = write_csv(f"{scratch}/new.csv", "ClientID,NPI\n7,10\n8,20\n,40\n6,60\n6,61\n")
    wh = Warehouse(spark, f"reload_{stop_after}", f"{scratch}/warehouse")
    before = tenants(load_table(spark, REFERRALS, old, wh))
    after = {6: ["60", "61"], 7: ["10"], 8: ["20"], 9: ["3"], None: ["40"]}

    point, pointed = Warehouse.point_tenant, []

    def stop(self, *args):
        if len(pointed) == stop_after:
            raise RuntimeError("stopped")
        pointed.append(args)
        point(self, *args)

    monkeypatch.setattr(Warehouse, "point_tenant", stop)
    with pytest.raises(RuntimeError):
        load_table(spark, REFERRALS, new, wh, mode="replace_tenants")
    middle = tenants(wh.read(REFERRALS))
    assert all(rows in (before.get(t), after[t]) for t, rows in middle.items())
    assert sum(middle.get(t) == after[t] != before.get(t) for t in after) == stop_after

    monkeypatch.setattr(Warehouse, "point_tenant", point)
    for _ in range(2):  # the second reload changes nothing
        assert tenants(load_table(spark, REFERRALS, new, wh, mode="replace_tenants")) == after
    appended = tenants(load_table(spark, REFERRALS, old, wh))
    assert appended[7] == ["1", "1", "10"] and appended[None] == ["4", "40"]


@pytest.mark.parametrize("stop_at", ["stage", "_note", "publish", "move_file", "finished"])
def test_arriving_files_load_once_after_any_stop(spark, scratch, monkeypatch, stop_at):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    write_csv(f"{landing}/1.csv", "ClientID,NPI\n7,1\n,2\n")
    wh = Warehouse(spark, f"arrivals_{stop_at.strip('_')}", f"{scratch}/warehouse")
    load = lambda: tenants(append_new_files(wh, REFERRALS, landing))
    assert load() == {7: ["1"], None: ["2"]}
    assert load() == {7: ["1"], None: ["2"]}  # no new file

    write_csv(f"{landing}/2.csv", "ClientID,NPI\n7,3\n8,4\n7,3\n")
    write_csv(f"{landing}/3.csv", 'ClientID,NPI\n,"5\n5"\n')
    calls = []

    def stop(original, at):
        def call(*args, **kw):
            calls.append(args)
            if len(calls) == at:
                raise RuntimeError("stopped")
            return original(*args, **kw)
        return call

    with monkeypatch.context() as patch:
        if stop_at == "move_file":
            patch.setattr(arrivals, "move_file", stop(arrivals.move_file, 2))
        elif stop_at == "finished":  # the second note of the run says that the batch is in the table
            patch.setattr(FileLedger, "_note", stop(FileLedger._note, 2))
        else:
            patch.setattr(FileLedger, stop_at, stop(getattr(FileLedger, stop_at), 2 if stop_at == "publish" else 1))
        with pytest.raises(RuntimeError):
            load()
    whole = {7: ["1", "3", "3"], 8: ["4"], None: ["2", "5\n5"]}
    assert load() == whole
    assert load() == whole
    assert wh.read(REFERRALS).where(F.col("client_id").isNull()).count() == 2
    # Other loads may write to the same table, and later files join them.
    extra = write_csv(f"{scratch}/extra.csv", "ClientID,NPI\n7,9\n")
    load_table(spark, REFERRALS, extra, wh, mode="replace_tenants")
    write_csv(f"{landing}/4.csv", "ClientID,NPI\n7,6\n")
    assert load() == whole | {7: ["6", "9"]}


def test_files_for_a_table_without_tenants(spark, scratch):
    os.makedirs(f"{scratch}/in")
    spec = get_spec("dim_dx_group")
    wh = Warehouse(spark, "arrivals_flat", f"{scratch}/warehouse")
    for i in (1, 2):
        write_csv(f"{scratch}/in/{i}.csv", f"Dx_Group_ID,Dx_Group_Desc\n{i},x\n")
        assert append_new_files(wh, spec, f"{scratch}/in").count() == i
