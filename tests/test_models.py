"""Sketches, lineage and the two predictive jobs, checked against exact or held-out answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import edition, list_data, record
from rankline.functions.text import decimal_value
from rankline.operators import approx, counts, identity, predict
from rankline.operators.base import keyed
from rankline.sources.tables import load_list_data


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return load_list_data(spark, odd_dir)


def test_approx_distinct_within_five_percent(odd):
    exact = keyed(odd).groupBy("list_name").agg(F.countDistinct("server_key").alias("n"))
    got = approx.approx_distinct_systems(odd).join(exact, "list_name").collect()
    assert got and all(abs(r.approx_systems - r.n) <= 0.05 * r.n for r in got)


def test_quantiles_lie_within_nearest_rank_bounds(odd):
    kept = counts.kept_records(odd, ["rmax"]).select("file_id", decimal_value("rmax").alias("v"))
    values = {}
    for r in kept.where("v is not null").collect():
        values.setdefault(r.file_id, []).append(r.v)
    import math
    for r in approx.approx_rmax_quantiles(odd).collect():
        vs = sorted(values[r.file_id])
        assert r.n == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vs[max(math.ceil((q - 0.01) * len(vs)), 1) - 1]
            hi = vs[min(math.ceil((q + 0.01) * len(vs)), len(vs)) - 1]
            assert got in vs and lo <= got <= hi


def _components(records, links):
    parent = {r: r for r in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for group in links.values():
        first = group[0]
        for other in group[1:]:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {r: min((x for x in records if find(x) == find(r))) for r in records}


def test_lineage_compares_links_once_for_all_files(spark, monkeypatch):
    sizes, search = [], identity.connected_components
    monkeypatch.setattr(identity, "connected_components", lambda pairs: sizes.append(pairs.count()) or search(pairs))
    files = [edition(i, "l", f"a_20{10 + i}06.csv", ["System ID", "Name", "Site ID"]) for i in range(1, 9)]
    rows = [record(i, n, system_id=str(n), name=f"N{n}", site_id="1") for i in range(1, 9) for n in (1, 2)]
    got = sorted(tuple(r) for r in identity.system_lineage(list_data(spark, files, rows)).collect())
    assert got == [(i, n, "l", 1, n) for i in range(1, 9) for n in (1, 2)] and sizes == [2]


def test_lineage_matches_union_find(spark):
    header = ["System ID", "Name", "Site ID"]
    files = [edition(i, "l", f"a_20{20 + i}06.csv", header) for i in (1, 2, 3)]
    # ids change between editions while name and site stay, so links chain across three files
    rows = [record(1, 1, system_id="10", name="A", site_id="1"), record(1, 2, system_id="11", name="B", site_id="1"),
            record(2, 1, system_id="12.0", name="A", site_id="1"), record(2, 2, system_id="", name="C", site_id="2"),
            record(3, 1, system_id="12", name="D", site_id="3"), record(3, 2, system_id="13", name="C", site_id="2"),
            record(3, 3, system_id="nan", name="E", site_id="")]
    data = list_data(spark, files, rows)
    got = {(r.file_id, r.record_no): (r.lineage_file_id, r.lineage_record_no)
           for r in identity.system_lineage(data, spark).collect()}
    links = {}
    for f, n, sid, name, site in [(1, 1, "10", "A", "1"), (1, 2, "11", "B", "1"), (2, 1, "12", "A", "1"),
                                  (2, 2, None, "C", "2"), (3, 1, "12", "D", "3"), (3, 2, "13", "C", "2"),
                                  (3, 3, None, "E", None)]:
        if sid:
            links.setdefault(("id", sid), []).append((f, n))
        if name and site:
            links.setdefault(("site", name, site), []).append((f, n))
    assert got == _components(list(got), links)


def test_imputation_beats_the_list_median_age(spark, odd):
    rows = predict._year_rows(odd)
    valid = rows.where(F.col("build_year").isNotNull())
    train, held = valid.where(F.col("record_no") % 5 != 0), valid.where(F.col("record_no") % 5 == 0)
    pred = predict.predict_years(predict.year_model(train), held).join(
        held.select("file_id", "record_no", "list_name", "build_year", "edition_year"), ["file_id", "record_no"])
    base = train.groupBy("list_name").agg(
        F.percentile(F.col("edition_year") - F.col("build_year"), 0.5).alias("m"))
    errs = pred.join(base, "list_name").agg(
        F.avg(F.abs(F.col("predicted_year") - F.col("build_year"))).alias("model"),
        F.avg(F.abs(F.col("edition_year") - F.col("m") - F.col("build_year"))).alias("baseline")).first()
    assert errs.model < errs.baseline
    targets = predict.build_year_imputation(odd)
    assert targets.where("predicted_year is null").count() == 0


def test_exit_scores_use_no_later_labels(spark, data_root):
    data = load_list_data(spark, f"{data_root}/sf0.1")
    examples = predict.exit_examples(data)
    n = data.files.groupBy("list_name").agg(F.max("edition_seq").alias("n"))
    scored = predict.score_exits(examples).join(n, "list_name").where(F.col("edition_seq") == F.col("n") - 1)
    pdf = scored.select("p_exit", "label").toPandas()
    ranks = pdf.p_exit.rank().values
    pos = pdf.label.values == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.6
    assert ((pdf.p_exit >= 0) & (pdf.p_exit <= 1)).all()


def _missing(text):
    tokens = {"", "None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#NA",
              "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "#N/A N/A"}
    return text is None or text.strip() in tokens


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_lineage_matches_union_find_on_tables(spark, data_root, sub):
    import os
    folder = os.path.join(data_root, sub)
    if not os.path.isdir(folder):
        pytest.skip("missing folder")
    data = load_list_data(spark, folder)
    recs = data.entries().select("list_name", "file_id", "record_no", "system_id", "name", "site_id").collect()
    nodes = {(r.list_name, r.file_id, r.record_no) for r in recs}
    links = {}
    for r in recs:
        node = (r.list_name, r.file_id, r.record_no)
        if not _missing(r.system_id):
            sid = r.system_id.strip()
            sid = sid[:-2] if sid.endswith(".0") else sid
            links.setdefault((r.list_name, "id", sid), []).append(node)
        if not _missing(r.name) and not _missing(r.site_id):
            links.setdefault((r.list_name, "site", r.name, r.site_id), []).append(node)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for group in links.values():
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest = {}
    for n in nodes:
        root = find(n)
        smallest[root] = min(smallest.get(root, n), n)
    want = {(n[1], n[2]): smallest[find(n)][1:] for n in nodes}
    got = {(r.file_id, r.record_no): (r.lineage_file_id, r.lineage_record_no)
           for r in identity.system_lineage(data, spark).collect()}
    assert got == want
