import math
import os
import re
from collections import Counter

import pytest

from panelkit.llm.language_model import OWN_WEIGHT, PRIOR, document_scores, score, train
from panelkit.llm.subwords import vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("frequent", [1, 1 << 18])
def test_counts_and_base_score(spark, monkeypatch, frequent):
    monkeypatch.setattr("panelkit.llm.language_model.FREQUENT", frequent)
    texts = ["The cat sat on the mat", "the dog É", "", None, "x" * 3000, "a\tb  a"]
    asked = [*texts, "A new word", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    count = Counter(t for text in texts for t in tokens(text))
    n, kinds = sum(count.values()), len(count)
    found = score(spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string"), train(docs, PATH), PATH).collect()
    assert len(found) == len(asked)
    for r in found:
        own = tokens(asked[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[t] > 0 for t in own), n)
        assert math.isclose(r["base_score"], sum(math.log10((count[t] + 1) / (n + kinds + 1)) for t in own), rel_tol=1e-9)
        assert -1e5 < r["score"] < 0


def ways(word, weights, plus):
    """The best or the total weight of all ways to write a word, and the pieces of the best."""
    found = [(1.0, [])] + [(0.0, [])] * len(word)
    for end in range(1, len(word) + 1):
        options = [(found[a][0] * weights[word[a:end]], found[a][1] + [word[a:end]]) for a in range(max(0, end - 30), end) if word[a:end] in weights]
        best = max(options)
        found[end] = (best[0] if plus is max else sum(o[0] for o in options), best[1])
    return found[-1]


@pytest.mark.parametrize("frequent", [1, 5, 1 << 18])
@pytest.mark.parametrize("complete", [True, False])
def test_score_is_the_weight_of_all_ways(spark, monkeypatch, frequent, complete):
    monkeypatch.setattr("panelkit.llm.language_model.FREQUENT", frequent)
    texts = ["The cat sat on the mat", "the dog the dog the Dog barked", "", None, "a cat a dog"]
    asked = [*texts, "A new newspaper new new NEW cat", "zebra", "Ünïcode the"]
    names, _, logs = vocabulary(PATH)
    own = {name: math.exp(w) for name, w in zip(names, logs.tolist(), strict=True)}
    count = Counter(t for text in texts for t in tokens(text))
    n, kinds = sum(count.values()), len(count)
    pieces = Counter()
    for word, times in count.items():
        for piece in ways(b" " + word.encode(), own, max)[1] if word else []:
            pieces[piece] += times
    share = {name: OWN_WEIGHT * w + pieces[name] for name, w in own.items()}
    whole = sum(share.values())
    share = {name: w / whole for name, w in share.items()}
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    model = train(rows, PATH, rows["doc_id"] < len(texts)) if complete else train(rows.where(f"doc_id < {len(texts)}"), PATH)
    for r in score(rows, model, PATH, complete).collect():
        total, seen = 0.0, Counter()
        for i, word in enumerate(tokens(asked[r["doc_id"]])):
            if word is None:
                p = count[None] / (n + kinds)
            else:
                p = (count[word] + kinds * ways(b" " + word.encode(), share, sum)[0]) / (n + kinds)
            total += math.log10((seen[word] + PRIOR * p) / (i + PRIOR))
            seen[word] += 1
        assert math.isclose(r["score"], total, rel_tol=1e-9), asked[r["doc_id"]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score(docs, train(docs.limit(0), PATH), PATH).first()["n_known"] == 0
    assert score(docs.limit(0), train(docs, PATH), PATH).collect() == []


def test_held_out_texts_are_likelier_than_by_shares_alone(spark, data_dir):
    """Over texts of known words: for new ones base_score is no probability, as each has the share of one word."""
    found = document_scores(spark, f"{data_dir}/sf0.1").where("held_out and n_known = n_tokens")
    found = found.groupBy().sum("score", "base_score").first()
    assert found["sum(score)"] > found["sum(base_score)"]
