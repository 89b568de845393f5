"""The name index against a scan of all names, on names made up for these tests."""

from __future__ import annotations

import random

import pytest

from regfin.functions.text import search_name
from regfin.operators import names as name_index
from regfin.operators.names import match_companies, names_containing, read_name_index, write_name_index

WORDS = ("hotel", "hôtel", "de", "la", "Gare", "gâre", "Straße", "STRASSE", "& Zoon", "n.v.", "Bed+Breakfast", "Ørsted", "11", "Zee", "zeezicht", "x")


def plain_pieces(name: str) -> set:
    return {name[i:i + 3] for i in range(len(name) - 2)} if len(name) >= 3 else {name} - {""}


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    rng = random.Random(5)
    names = [(f"0{rng.randrange(1, 150):03d}", " ".join(rng.sample(WORDS, rng.randint(1, 4)))) for _ in range(400)]
    names += [("0.001", "Hotel de la Gare"), ("0002", "HOTEL DE LA GARE"), ("0003", "Hôtel de la Gare"), ("0004", "ab"), ("0005", "  "), ("0006", None), ("2001", "Hotel of a site")]
    offices = {f"{n:04d}": str(1000 + n % 7) for n in range(150)}
    root = str(tmp_path_factory.mktemp("names") / "index")
    write_name_index(spark.createDataFrame(names, "EntityNumber string, Denomination string"),
                     spark.createDataFrame([(f"{n:04d}",) for n in range(150)], "EnterpriseNumber string"),
                     spark.createDataFrame([(*o, "REGO") for o in offices.items()], "EntityNumber string, Zipcode string, TypeOfAddress string"), root)
    known = {(n.replace(".", "") if n != "0.001" else "0001", search_name(d)) for n, d in names if d and n != "2001"}
    return read_name_index(spark, root), {(n, d) for n, d in known if d}, offices


@pytest.mark.parametrize("text", ["Gare", "HÔTEL de", "strasse", "ß", "e", "11", "zz top", "", "n v", "+", "hotel de la gare"])
def test_search_finds_what_a_scan_finds(register, text):
    index, known, _ = register
    wanted = search_name(text)
    got = [r["name"] for r in names_containing(index, text).collect()]
    assert sorted(got) == sorted({d for _, d in known if wanted and wanted in d})


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_matches_equal_all_pairs(spark, register, least):
    index, known, offices = register
    rng = random.Random(6)
    wanted = {("Hotl de la Gare", "1002"), ("Hotel de la Gare", None), ("ab", "1000"), ("a", None), ("??", None), ("Nothing like it", "1000"), ("", "1"), (None, "1")}
    for _ in range(60):
        name = " ".join(rng.sample(WORDS, rng.randint(1, 4)))
        wanted.add((name[:4] + name[5:], str(rng.randrange(1000, 1008))))
    want = {}
    for name, postcode in wanted:
        mine, best = plain_pieces(search_name(name or "")), None
        for number, other in known:
            theirs = plain_pieces(other)
            score = len(mine & theirs) / len(mine | theirs)
            if mine and score >= least:
                best = min(best or (0,), (-score, offices.get(number) != postcode, number)) if best else (-score, offices.get(number) != postcode, number)
        want[name, postcode] = (best[2], round(-best[0], 9)) if best else (None, None)
    got = match_companies(index, spark.createDataFrame(sorted(wanted, key=repr), "name string, postcode string"), least).collect()
    assert len(got) == len(wanted)
    assert {(r["name"], r["postcode"]): (r["match_number"], r["score"] and round(r["score"], 9)) for r in got} == want


def test_few_names_are_compared_piece_by_piece(spark, register, monkeypatch):
    rows, write = {}, name_index.staged

    def counted(df, name):
        done = write(df, name)
        rows[name] = done.count()
        return done

    monkeypatch.setattr(name_index, "staged", counted)
    wanted = spark.createDataFrame([(name[:4] + name[5:],) for name in sorted({d for _, d in register[1]})], "name string").distinct()
    name_index.similar_names(register[0], wanted).collect()
    assert 0 < rows["scored-names"] <= rows["near-names"] < 1.5 * rows["scored-names"]


def test_a_search_reads_by_piece(register):
    """The filter on the piece reaches the files, which are sorted by it."""
    plan = names_containing(register[0], "zeezicht")._jdf.queryExecution().toString()
    assert "EqualTo(piece," in plan
