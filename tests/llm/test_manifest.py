"""The manifest equals a tree built plainly, and tells changed rows from unchanged ones. All rows are made up."""

from hashlib import sha256

from tripmart.llm.manifest import BLOCK, manifest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, arrived string, _pos int, leaf int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def plain_roots(rows):
    """The root, and each language's, of a tree built level by level."""
    by_lang = {}
    for doc_id, lang, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))):
        by_lang.setdefault(lang, []).append(leaf(doc_id, lang, text))
    order = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    subroots = {x: top(by_lang[x]) for x in order}
    return top([subroots[x] for x in order]), subroots


def made(spark, rows):
    return manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, "doc_id", "lang", {"text": "arrived"})


def test_changed_rows_lead_to_another_root(spark):
    rows = [(k, "en" if k % 5 else "é", f"text {k}", f"text {k}" + "!" * (k % 100 == 7), 0, 0) for k in range(BLOCK + 900)]
    rows += [(3, None, None, None, 0, 0), (3, "", "", None, 0, 0), (None, "en", "a", "a", 0, 0), (2, "en", "text 2", "text 2", 0, 0)]
    root, subroots = plain_roots(rows)
    got = made(spark, rows).collect()
    assert len(got) == len(rows) and {r.root for r in got} == {root}
    assert {r.subroot for r in got} == set(subroots.values())
    assert sorted(r.leaf for r in got) == sorted(leaf(*r[:3]) for r in rows)
    changed = {leaf(*r[:3]) for r in rows if r[2] != r[3]}
    assert {r.leaf for r in got if not r.verified} == changed
    assert all((r.folded_root == root) == r.verified for r in got)


def test_small_trees(spark):
    (one,) = made(spark, [(1, None, "x", "x", 0, 0)]).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof == []
    three = {r.doc_id: r for r in made(spark, [(k, "en", "x", "x", 0, 0) for k in range(3)]).collect()}
    a, b, c = (leaf(k, "en", "x") for k in range(3))
    assert three[2].proof == ["", "L" + digest(a, b)] and three[0].proof == ["R" + b, "R" + digest(c)]
    assert made(spark, []).count() == 0
