"""The word model against a plain version, and on texts that it should tell apart; all texts are made up."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter

import pytest

from loanbook.llm import kneser_ney, tables


def _sentence(draw: random.Random, letters: str, between: str) -> str:
    """Words that mostly follow each other in a fixed order."""
    at, out = draw.randrange(len(letters)), []
    for _ in range(40):
        out.append(letters[at] * (1 if not between else 3))
        at = (at + draw.choice([1, 1, 1, 2])) % len(letters)
    return between.join(out)


def _plain_perplexities(trusted: list[str], texts: list[str]) -> list[float]:
    """Interpolated modified Kneser-Ney over pairs of words, by dictionaries."""

    def discounts(counts):
        sizes = Counter(counts.values())
        n1, n2, n3, n4 = (sizes[k] for k in (1, 2, 3, 4))
        cuts = [0.5] * 3
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            cuts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        cuts = [min(max(c, 0.05), k - 0.05) for k, c in enumerate(cuts, 1)]
        return {key: cuts[min(n, 3) - 1] for key, n in counts.items()}

    events = lambda text: list(zip(["<s>", *text.split()], [*text.split(), "</s>"]))
    pairs = Counter(e for text in trusted for e in events(text))
    cut, single = discounts(pairs), Counter(word for _, word in pairs)
    single_cut, total = discounts(single), len(pairs)
    unknown = sum(single_cut.values()) / total / (len(single) + 1)
    after, rest = Counter(), Counter()
    for (before, word), n in pairs.items():
        after[before] += n
        rest[before] += cut[before, word]

    def p(before, word):
        alone = (single[word] - single_cut[word]) / total + unknown if word in single else unknown
        if before not in after:
            return alone
        return (pairs[before, word] - cut.get((before, word), 0)) / after[before] + rest[before] / after[before] * alone

    return [math.exp(-sum(math.log(p(*e)) for e in events(text)) / len(events(text))) for text in texts]


@pytest.mark.parametrize("frequent", [3, 1 << 17])
def test_perplexities_equal_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(kneser_ney, "FREQUENT", frequent)
    draw = random.Random(4)
    texts = [" ".join(draw.choice("aabbcdefghij") + draw.choice(["", "", "x", "y"]) for _ in range(draw.randint(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate([*texts, "never seen a", None, " "])], "id int, stratum string, text string")
    got = {r.id: r.perplexity for r in kneser_ney.score(docs, *kneser_ney.train(docs.where("id < 40"))).collect()}
    assert got.pop(61) is None and got.pop(62) is None
    assert [got[i] for i in range(61)] == pytest.approx(_plain_perplexities(texts[:40], [*texts, "never seen a"]), rel=1e-9)


def test_grams_in_many_packets_find_their_values(spark, monkeypatch):
    for name, value in {"FREQUENT": 5, "PART": 1, "WAITING": 40}.items():
        monkeypatch.setattr(kneser_ney, name, value)
    draw = random.Random(9)
    texts = [" ".join(str(int(draw.paretovariate(0.7))) for _ in range(draw.randint(1, 60))) for _ in range(80)]
    # Ids repeat or are missing, and so do texts.
    rows = [(None if i % 9 == 0 else i // 2, None, t) for i, t in enumerate([*texts, *texts[:9]])]
    docs = spark.createDataFrame(rows, "id int, stratum string, text string")
    learned = spark.createDataFrame([(t,) for t in texts[:50]], "text string")
    got = sorted(r.perplexity for r in kneser_ney.score(docs, *kneser_ney.train(learned)).collect())
    assert got == pytest.approx(sorted(_plain_perplexities(texts[:50], [t for _, _, t in rows])), rel=1e-9)


def test_counts_are_removed_once_the_model_is_made(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "shared_work_dir", lambda _, purpose: f"{tmp_path}/{purpose}/{uuid.uuid4().hex}")
    model, _ = kneser_ney.train(spark.createDataFrame([("a b a c",), ("b a",)], "text string"))
    assert {f.parent.parent.name for f in tmp_path.rglob("*.parquet")} == {"model"}
    assert model.count() == 5 + 7  # a, b, c, start and end; pairs


def test_disorder_is_seen_in_every_script(spark):
    draw, rows = random.Random(6), []
    for stratum, letters, between in [("en", "abcdefghijklmnop", " "), ("ru", "абвгдежзиклмнопр", " "), ("zh", "天地人日月山水火木金土石田禾米竹", "")]:
        for i in range(150):
            text = _sentence(draw, letters, between)
            parts = text.split() if between else list(text)
            draw.shuffle(parts)
            rows += [(f"{stratum}{i}", stratum, text), (f"{stratum}{i} shuffled", stratum, between.join(parts))]
    docs = spark.createDataFrame(rows, "doc_id string, lang string, text string")
    labels = docs.where("NOT doc_id LIKE '% shuffled'").selectExpr("doc_id", "1 AS quality")
    got = {r.doc_id: r for r in kneser_ney.judge_by_perplexity(docs, labels).collect()}
    assert len(got) == len(rows)
    for doc_id, _, _ in rows[::2]:
        assert got[doc_id + " shuffled"].perplexity > 1.5 * got[doc_id].perplexity
    assert sum(r.kept for k, r in got.items() if "shuffled" in k) == 0
    # About 30 held-out texts set each threshold, so one good text in 31 is expected above it.
    assert sum(r.kept for k, r in got.items() if "shuffled" not in k) > 0.93 * len(rows) / 2
