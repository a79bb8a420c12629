"""Families of edited copies, repeated text blocks without article tags, and rare short terms."""

import itertools
import random

from pyspark.sql import functions as F

from sparkledger.llm import main_text, near_duplicates, toxicity


def shingles(text):
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))}


def test_edited_copies_of_one_text(spark):
    """Made-up copies near the threshold: some link to each other and not to the group's head."""
    dice = random.Random(11)
    vocabulary = [f"w{k}" for k in range(500)]
    texts = []
    for family in range(3):
        versions = [dice.choices(vocabulary, k=120)]
        for _ in range(45):
            words = list(dice.choice(versions))
            for _ in range(dice.randint(1, 3)):
                words[dice.randrange(len(words))] = dice.choice(vocabulary)
            if dice.random() < 0.3:
                words = words[:dice.randint(90, 120)]
            versions.append(words)
        texts += [" ".join(v) for v in versions]
    dice.shuffle(texts)
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    want = {k: find(k) for k in range(len(texts))}
    assert 3 < len(set(want.values())) < len(texts) / 2
    assert found == want


def plain_densities(node, share):
    """Density of every element, by recursion over the tree; returns characters, tags and those of links."""
    import math
    chars, tags, link_chars, link_tags, found = node.own, len(node.children), 0, 0, {}
    for child in node.children:
        c, t, lc, lt, below = plain_densities(child, share)
        chars, tags = chars + c, tags + t
        link_chars += c if child.tag == "a" else lc
        link_tags += lt + (child.tag == "a")
        found |= below
    if chars:
        t, other = max(tags, 1), max(chars - link_chars, 1)
        base = max(math.log(chars / other * link_chars + share * chars + math.e), 1) + 1
        found[node] = chars / t * math.log(chars / max(link_chars, 1) * t / max(link_tags, 1) + math.e, base)
    return chars, tags, link_chars, link_tags, found


def test_density_chooses_the_text():
    # A made-up page; nothing but density tells its parts apart.
    long_ = "A paragraph of the report that says more than its heading does, and then some. " * 6
    page = f"""<body><div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>
      <h3>Heading</h3><p>Short introduction.</p><div><p>{long_}</p><p>{long_}</p></div><p>The end.</p>
      <ul><li><a href=4>Next page</a><li><a href=5>Last page</a></ul><div>(c) us</div></body>"""
    assert main_text.extract(page).split("\n") == ["Heading", "Short introduction.", long_.strip(), long_.strip(), "The end."]
    root, _ = main_text.parse(page)
    best = main_text.measure(root)
    *_, densities = plain_densities(root, root.link_chars / root.chars)
    nodes = [root]
    for node in nodes:
        nodes += node.children
        assert abs(node.density - densities.get(node, 0)) < 1e-6 * (1 + node.density)
    assert best is max(nodes, key=lambda n: n.own + sum(densities.get(c, 0) for c in n.children))


def test_article_tags_change_nothing(spark, medium):
    pages = spark.read.parquet(f"{medium}/pages.parquet")
    plain = pages.withColumn("html", F.regexp_replace("html", r"<(/?)(article|main)\b", "<$1div"))
    texts = [{r.page_id: r.text for r in main_text.main_texts(p).collect()} for p in (pages, plain)]
    assert texts[0] == texts[1] and all(texts[0].values())


def test_short_terms_are_learned(spark):
    dice = random.Random(2)
    vocabulary = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for k in range(400):
        words = dice.choices(vocabulary, k=30)
        if k % 2:
            words.insert(dice.randrange(1, 30), "zq")   # made up: a two-letter term of abuse
        rows.append((k, " ".join(words), k % 2))
    whole, _, _ = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "zq" in whole
