"""Register CSV reading, layer round trips and versioned tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from regfin.sources import layers
from regfin.sources.registry import read_registry


def write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


# Register lines made up for the test: a doubled quote, a short line, an
# over-long line and a literal NA.
CSV = ('"EntityNumber","Language","TypeOfDenomination","Denomination"\n'
       '"0123.456.789","1","001","Hôtel ""Le Lion"" SA"\n'
       '"0123.456.790","2","001"\n'
       '"0123.456.791","1","001","A","extra"\n'
       '"0123.456.792","1","001","NA"\n')


def test_strict_and_lenient_reads(spark):
    folder = write_text(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "denomination", CSV)
    strict = read_registry(spark, folder, "denomination").orderBy("_seq").collect()
    assert len(strict) == 4
    assert strict[0].Denomination == 'Hôtel "Le Lion" SA'
    assert strict[1].Denomination is None
    lenient = read_registry(spark, folder, "denomination", lenient=True).orderBy("_seq").collect()
    assert [r.EntityNumber for r in lenient] == ["0123.456.789", "0123.456.790", "0123.456.792"]
    assert lenient[-1].Denomination == "NA"
    assert [r._seq for r in lenient] == sorted(r._seq for r in lenient)


def test_csv_parquet_round_trip(spark, sf001):
    src = spark.read.parquet(f"{sf001}/enterprise.parquet")
    base = tempfile.mkdtemp(prefix="run-roundtrip-", dir="/tmp")
    cols = [c for c in src.columns if c != "_seq"]
    (src.orderBy("_seq").select(*cols).coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(base, "enterprise")))
    back = read_registry(spark, os.path.join(base, "enterprise"), "enterprise").drop("_seq", "_source")
    # Empty text reads back as NULL, as the register has no empty values of its own.
    want = src.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])
    assert sorted(back.collect(), key=repr) == sorted(want.collect(), key=repr)
    path = layers.write_layer(back, base, "bronze", "enterprise")
    assert sorted(spark.read.parquet(path).collect(), key=repr) == sorted(back.collect(), key=repr)


def test_versions_commit_after_data(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-versions-", dir="/tmp"), "t")
    assert layers.read_latest(spark, table) is None
    layers.write_version(spark.createDataFrame([(1,)], "x int"), table, 0)
    layers.write_version(spark.createDataFrame([(2,)], "x int"), table, 1)
    # Data without a commit row (an interrupted write) is never read.
    spark.createDataFrame([(3,)], "x int").write.parquet(layers.version_path(table, 2))
    assert layers.list_versions(spark, table) == [0, 1]
    assert layers.read_latest(spark, table).collect()[0].x == 2
    assert layers.read_latest(spark, table, before=1).collect()[0].x == 1
    layers.write_version(spark.createDataFrame([(5,)], "x int"), table, 1)
    assert layers.read_latest(spark, table).collect()[0].x == 5


def test_filing_tree_round_trip(spark, sf001):
    from regfin.sources.filings import read_filing_tree
    lines = spark.read.parquet(f"{sf001}/filing_lines.parquet").filter(F.col("key").isNotNull())
    rows = lines.collect()
    base = tempfile.mkdtemp(prefix="run-tree-", dir="/tmp")
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r.file_path, []).append(r)

    def q(v):
        return '"' + v.replace('"', '""') + '"'

    for path, rs in files.items():
        target = os.path.join(base, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        by_line = {r.line_no: r for r in rs}
        with open(target, "w", encoding="utf-8") as fh:
            for n in range(1, max(by_line) + 1):
                r = by_line.get(n)
                fh.write("\n" if r is None else f"{q(r.key)},{q(r.value or '')}\n")
    got = read_filing_tree(spark, base)
    want = lines.select("file_path", "line_no", "key", F.coalesce("value", F.lit("")).alias("value"))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_lines_keep_their_place_whatever_the_files(spark):
    """The same made-up lines in one file and in many, read in small splits; blank and short lines are among them."""
    lines = [f'0{i:09d},1,001,"name, ""{i}"" {"x" * (i % 50)}"' if i % 9 else f"0{i:09d},2" for i in range(3000)]
    header = "EntityNumber,Language,TypeOfDenomination,Denomination"
    seen = []
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for cuts, size in (([0, 3000], "128m"), ([0, 3000], "7000"), ([0, 1, 40, 1700, 1700, 3000], "7000")):
            folder = tempfile.mkdtemp(prefix="run-lines-", dir="/tmp")
            for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                with open(os.path.join(folder, f"part-{n:05d}.csv"), "w", encoding="utf-8") as fh:
                    fh.write("\n".join([header, *lines[a:b]]) + "\n")
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "100")
            df = read_registry(spark, folder, "denomination")
            seen.append({r["_seq"]: r["EntityNumber"] for r in df.collect()})
            assert size == "128m" or df.rdd.getNumPartitions() > 10
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert all(s == {i: f"0{i:09d}" for i in range(3000)} for s in seen)


def test_a_header_of_another_table_fails_a_strict_load(spark, caplog):
    from regfin.plans.builds import register_csv_ingest
    base = tempfile.mkdtemp(prefix="run-header-", dir="/tmp")
    write_text(base, "denomination", CSV)
    write_text(base, "meta", "Variable,Wrong\nx,y\n")
    report = {r["table_name"]: tuple(r)[1:] for r in register_csv_ingest(spark, base, f"{base}/lake", tables=("denomination", "meta")).collect()}
    assert report == {"denomination": (4, 4, 15, "ok"), "meta": (0, 0, 0, "failed")}
    assert "register table meta failed" in caplog.text
    loaded = spark.read.parquet(f"{base}/lake/bronze/denomination").orderBy("_seq").collect()
    assert loaded[0]["EntityNumber"] == "0123456789" and [r["_seq"] for r in loaded] == [0, 1, 2, 3]


def test_bronze_from_csv_folder(spark, sf001):
    from regfin.plans.builds import register_csv_ingest
    from regfin.sources.registry import REGISTER_COLUMNS
    base = tempfile.mkdtemp(prefix="run-bronze-csv-", dir="/tmp")
    for name in ("enterprise", "meta"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet").select(*REGISTER_COLUMNS[name])
        (df.coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(base, name)))
    report = {r.table_name: (r.rows, r.status) for r in
              register_csv_ingest(spark, base, os.path.join(base, "lake"), tables=("enterprise", "meta", "codes")).collect()}
    n = spark.read.parquet(f"{sf001}/enterprise.parquet").count()
    assert report["enterprise"] == (n, "ok") and report["meta"] == (5, "ok")
    assert report["codes"] == (0, "failed")  # no such folder: reported, the others still load
