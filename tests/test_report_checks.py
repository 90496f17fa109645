"""Reports over the published tables equal plain Python computations over
those tables, on the small test tables and on the odd ones."""

from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from taxastat import jobs
from taxastat.config import TRIM_CHARS
from taxastat.plans import reports
from taxastat.sources.tables import table_path

FOLDERS = ["sf0.001", "odd"]
_cache = {}


def published(spark, folder):
    """(species list rows, regional table rows) of one folder, computed once."""
    if folder not in _cache:
        root = data_dir(folder)
        _cache[folder] = (
            jobs.species_list_job(spark, root).collect(),
            jobs.regional_statuses_job(spark, root).collect(),
        )
    return _cache[folder]


@pytest.mark.parametrize("folder", FOLDERS)
def test_taxa_without_status(spark, folder):
    species, _ = published(spark, folder)
    cols = reports.NATIONAL_STATUS_COLUMNS
    expected = Counter((r.CD_REF, r.Groupe, r.LB_NOM) for r in species if all(r[c] is None for c in cols))
    got = Counter(tuple(r) for r in jobs.taxa_without_status_job(spark, data_dir(folder)).collect())
    assert got == expected and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_counts_by_group(spark, folder):
    species, _ = published(spark, folder)
    cols = reports.NATIONAL_STATUS_COLUMNS
    expected = defaultdict(lambda: [0] * (1 + len(cols)))
    for r in species:
        row = expected[r.Groupe]
        row[0] += 1
        for i, c in enumerate(cols):
            row[i + 1] += r[c] is not None
    got = {r.Groupe: list(r)[1:] for r in jobs.status_counts_by_group_job(spark, data_dir(folder)).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_threatened_national(spark, folder):
    species, _ = published(spark, folder)
    expected = {}
    for r in species:
        items = set()
        for c in reports.RED_LIST_COLUMNS:
            if r[c] is not None:
                items |= set(r[c].split(", "))
        worst = next((cat for cat in reports.THREAT_CATEGORIES if cat in items), None)
        if worst:
            expected[r.CD_REF] = (r.Groupe, worst)
    got = {r.CD_REF: (r.Groupe, r.worst) for r in jobs.threatened_national_job(spark, data_dir(folder)).collect()}
    assert got == expected and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_summary(spark, folder):
    _, regional = published(spark, folder)
    rows, taxa = Counter(), defaultdict(set)
    flags = defaultdict(Counter)
    for r in regional:
        rows[r.REGION] += 1
        if r.CD_REF is not None:
            taxa[r.REGION].add(r.CD_REF)
        for c in ["PR", "LRR", "LRR_N", "PD", "ZNIEFF"]:
            flags[r.REGION][c] += r[c] is not None
    got = {r.REGION: r for r in jobs.region_summary_job(spark, data_dir(folder)).collect()}
    assert set(got) == set(rows)
    for region, r in got.items():
        f = flags[region]
        assert (r.n_rows, r.n_taxa, r.n_pr, r.n_lrr, r.n_lrr_n, r.n_pd, r.n_znieff) == (
            rows[region], len(taxa[region]), f["PR"], f["LRR"], f["LRR_N"], f["PD"], f["ZNIEFF"]
        )


@pytest.mark.parametrize("folder", FOLDERS)
def test_regional_vs_national_red_list(spark, folder):
    root = data_dir(folder)
    national = {r.CD_REF: r.LRN for r in jobs.national_red_list_job(spark, root).collect()}
    expected = {
        (r.REGION, r.CD_REF): (r.LRR, national[r.CD_REF])
        for r in jobs.regional_red_list_job(spark, root).collect()
        if r.CD_REF in national and r.LRR is not None and national[r.CD_REF] is not None
        and r.LRR != national[r.CD_REF]
    }
    got = {(r.REGION, r.CD_REF): (r.LRR, r.LRN) for r in jobs.regional_vs_national_red_list_job(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_determinant_by_region_group(spark, folder):
    root = data_dir(folder)
    groups = {r.CD_NOM: r.Groupe for r in jobs.taxon_groups_job(spark, root).collect()}
    expected = Counter(
        (r.REGION, groups.get(r.CD_REF)) for r in jobs.determinant_species_job(spark, root).collect()
    )
    got = {(r.REGION, r.Groupe): r.n_taxa for r in jobs.determinant_by_region_group_job(spark, root).collect()}
    assert got == dict(expected) and got


def _whole_id(raw):
    if raw is None:
        return None
    text = raw.strip(TRIM_CHARS)
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    return int(value) if value.is_finite() and value == value.to_integral_value() else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_paca_ids_read_as_whole_numbers(spark, folder):
    root = data_dir(folder)
    raw = pq.read_table(table_path(root, "lrr_paca")).to_pylist()
    cols = ["LRR_N", "LRR_N_det", "LRR_H", "LRR_H_det", "LRR_P", "LRR_P_det"]
    expected = Counter((r["CD_NOM"], _whole_id(r["CD_NOM"]), *[r[c] for c in cols]) for r in raw)
    got = Counter(tuple(r) for r in jobs.paca_patch_ingest_job(spark, root).collect())
    assert got == expected


# White space a padded value starts or ends with, no-break space included.
PADDING = " \t\n\r\u00a0"


@pytest.mark.parametrize("folder", FOLDERS)
def test_padded_text_values(spark, folder):
    root = data_dir(folder)
    expected = {}
    for name in ["taxref", "bdc", "dep"]:
        table = pq.read_table(table_path(root, name))
        for field in table.schema:
            if str(field.type) not in ("string", "large_string"):
                continue
            n = sum(1 for v in table.column(field.name).to_pylist() if v and (v[0] in PADDING or v[-1] in PADDING))
            if n:
                expected[(name, field.name)] = n
    got = {(r.table_name, r.column_name): r.n_values for r in jobs.padded_text_values_job(spark, root).collect()}
    assert got == expected and got


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_ingest_trims_numbers_and_sets_aside_empty_keys(spark, folder):
    root = data_dir(folder)
    raw = pq.read_table(table_path(root, "bdc")).to_pylist()
    got = jobs.register_ingest_job(spark, root)
    cols = got.columns[1:]

    def clean(v):
        return v.strip(TRIM_CHARS) if isinstance(v, str) else v

    expected = {}
    for i, r in enumerate(raw):
        row = {c: clean(r[c]) for c in cols}
        if row["LB_TYPE_STATUT"] != "" and row["LB_ADM_TR"] != "":
            expected[i] = tuple(row[c] for c in cols)
    rows = {r.ord: tuple(r)[1:] for r in got.collect()}
    assert rows == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_codes_number_each_distinct_value(spark, folder):
    species, regional = published(spark, folder)
    values = {"Groupe": {r.Groupe for r in species} - {None}, "REGION": {r.REGION for r in regional} - {None}}
    got = defaultdict(dict)
    for r in jobs.category_dictionary_job(spark, data_dir(folder)).collect():
        got[r.column_name][r.value] = r.code
    assert set(got) == set(values)
    for column, known in values.items():
        assert set(got[column]) == known
        assert sorted(got[column].values()) == list(range(1, len(known) + 1))


def parse_record(text):
    """Fields of one semicolon record: quoted text, or a bare token (NA is missing)."""
    fields, i = [], 0
    while True:
        if text.startswith('"', i):
            j, buf = i + 1, []
            while True:
                k = text.index('"', j)
                buf.append(text[j:k])
                if text.startswith('"', k + 1):
                    buf.append('"')
                    j = k + 2
                else:
                    i = k + 1
                    break
            fields.append("".join(buf))
        else:
            k = text.find(";", i)
            token = text[i:] if k < 0 else text[i:k]
            fields.append(None if token == "NA" else int(token))
            i = len(text) if k < 0 else k
        if i >= len(text):
            return fields
        assert text[i] == ";"
        i += 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_species_list_text_reads_back_as_the_table(spark, folder):
    root = data_dir(folder)
    species, _ = published(spark, folder)
    records = sorted(jobs.species_list_csv_job(spark, root).collect())
    assert [r.record_no for r in records] == list(range(1, len(species) + 2))
    assert parse_record(records[0].record) == list(species[0].__fields__)
    assert [parse_record(r.record) for r in records[1:]] == [list(r) for r in species]


@pytest.mark.parametrize("folder", FOLDERS)
def test_legal_texts_text_reads_back_as_the_table(spark, folder):
    root = data_dir(folder)
    texts = jobs.legal_texts_job(spark, root).collect()
    lines = sorted(jobs.legal_texts_csv_job(spark, root).collect())
    assert [r.line_no for r in lines] == list(range(1, len(texts) + 2))
    assert lines[0].line == '"LB_TYPE_STATUT";"CODE_STATUT";"LABEL_STATUT"'
    assert [parse_record(r.line) for r in lines[1:]] == [list(r) for r in texts]


def test_only_rows_with_repeated_hashes_are_compared_as_text(spark):
    from taxastat.operators.quality import duplicate_rows

    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (None, "a"), (1, None), (2, "a")], "n long, t string")
    found = duplicate_rows(rows, ["n", "t"])
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", 2), (None, "a", 3)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
