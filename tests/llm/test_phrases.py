"""Set phrases against plain counting, on small rows built here."""

import random
import re
from collections import Counter, defaultdict

from eventide.llm import phrases


def plain_phrases(rows, per_language, threshold, cover_percent):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= threshold}
        covered = Counter()
        for p, a in candidates.items():
            for inner in (p[:2], p[1:]) if len(p) == 3 else ():
                covered[inner] = max(covered[inner], a)
        ranked = []
        for p, a in candidates.items():
            if not covered[p] or 100 * covered[p] < cover_percent * a:
                score, _, left, right = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, text.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, text, left, right) in enumerate(sorted(ranked)[:per_language])]
    return sorted(found)


def made_rows():
    """Texts from few words, with set phrases, breaks, odd white space and rows without text or language."""
    pick = random.Random(3)
    rows = []
    for _ in range(400):
        words = []
        while len(words) < 40:
            words += pick.choice([["New", "york", "city"], ["é", "ß"], ["a"], ["a"], ["b"], [f"w{pick.randrange(60)}"], ["c."], ["d,e"]])
        rows.append((pick.choice(["en", "de", None]), pick.choice([" ", "  ", "\t", "  "]).join(words)))
    return rows + [("en", None), ("en", ""), (None, " ,. "), ("fr", "one two"), ("en", "a a a a a a a a a a a a a")]


def found_phrases(spark, rows, **settings):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long").repartition(5)
    return sorted(tuple(r) for r in phrases.find_phrases(docs, **settings).collect())


def test_phrases_match_plain_counting(spark):
    rows = made_rows()
    wanted = plain_phrases(rows, 40, 10, 50)
    assert len(wanted) > 80
    assert found_phrases(spark, rows, per_language=40) == wanted
    assert found_phrases(spark, rows, per_language=40, shards=3) == wanted


def test_counts_stay_exact_when_the_table_of_starts_is_full(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TABLE_BITS", 7)
    rows = made_rows()
    assert found_phrases(spark, rows, per_language=1_000, threshold=5) == plain_phrases(rows, 1_000, 5, 50)


def test_no_rows_and_no_phrases(spark):
    assert found_phrases(spark, [("en", "one two three")], per_language=5) == []
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.find_phrases(empty, per_language=5).count() == 0
