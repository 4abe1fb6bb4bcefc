"""Boilerplate lines go; lines of copied documents and ordinary lines stay."""

from ordercraft.llm.lines import remove_boilerplate

SCHEMA = "doc_id long, text string, source string, line string"


def test_only_boilerplate_goes(spark):
    rows = [(i, f"own {i}\n Legal notice \nmore {i}\n\nlast {i}", f"site{i}", "clash") for i in range(10)]
    rows += [(20 + i, "copied a\ncopied b\ncopied c", f"site{i}", "clash") for i in range(10)]
    rows += [(40 + i, f"x{i}\nless spread\ny{i}", f"site{i % 9}", "clash") for i in range(30)]
    rows += [(80, None, "site0", "c"), (81, "", None, "c"), (None, "Legal notice", None, "c"),
             (0, rows[0][1], "site0", "clash"), (82, "a\n" * 20_000, "site1", "c")]
    out = remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    expected = {(i, t and "\n".join(x for x in t.split("\n") if x.strip() != "Legal notice")) for i, t, *_ in rows}
    assert {(r["doc_id"], r["text"]) for r in out} == expected
    assert sum(r["removed_lines"] for r in out) == 12


def test_threshold_is_exact(spark):
    rows = [(i, f"{i} a\nwide\n{i} b", f"s{i % 300}", "") for i in range(600)]
    rows += [(1000 + i, f"{i} c\nnarrow\n{i} d", f"s{i % 299}", "") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = remove_boilerplate(docs, min_sites=300).where("removed_lines > 0").collect()
    assert sorted(r["doc_id"] for r in out) == list(range(600))
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_copies_do_not_hide_boilerplate(spark):
    notice = ["All rights reserved", "Terms of use", "Contact us"]
    rows = [(i, "\n".join([f"own {i}", "", *notice, "", f"more {i}"]), f"site{i % 12}", "") for i in range(40)]
    rows += [(100 + i, rows[0][1], f"site{i % 12}", "") for i in range(300)]
    rows += [(500 + i, "copied a\n\ncopied b\ncopied c", f"site{i % 12}", "") for i in range(300)]
    out = remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {r["doc_id"]: r["text"] for r in out}
    assert all(texts[i] == f"own {i}\n\n\nmore {i}" for i in range(40))
    assert sum(r["removed_lines"] for r in out) == 3 * 340
