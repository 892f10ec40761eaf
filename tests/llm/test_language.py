import numpy as np

from changestream.llm.language import ContextTrees, document_languages, folded, four_grams, learn, predict


def slow_bits(text, training):
    """The same code lengths from plain counts."""
    total = 0.0
    for i in range(3, len(text)):
        for order in (3, 2, 1, 0):
            context = text[i - order : i]
            follow = [t[j] for t in training for j in range(3, len(t)) if t[j - order : j] == context]
            if follow and text[i] in follow:
                total += np.log2((len(follow) + len(set(follow))) / follow.count(text[i]))
                break
            if follow:
                total += np.log2((len(follow) + len(set(follow))) / len(set(follow)))
        else:
            total += 8
    return total


def test_code_lengths_match_brute_force():
    training = {"a": [folded("the cat and the hat")], "b": [folded("le chat et le chapeau")]}
    counts = [np.concatenate([four_grams(np.frombuffer(t, np.uint8)) for t in texts]) for texts in training.values()]
    grams = np.unique(np.concatenate(counts))
    table = np.array([[(c == g).sum() for c in counts] for g in grams])
    texts = [folded(t) for t in ("the chat", "zzz é q", "", "hat hat hat")]
    found = ContextTrees(grams, table).text_bits(texts)
    expected = [[slow_bits(t, texts_) for texts_ in training.values()] for t in texts]
    assert np.allclose(found, expected)


def test_held_out_accuracy(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.01").join(truth, "doc_id").filter("held_out").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    rows = [(None, None, "en"), (1, "", "en"), (1, "12 34", "en"), (2, "x" * 200_000, None), (3, "hello there", "en")]
    docs = spark.createDataFrame(rows, "id long, text string, score string").drop("score")
    labelled = spark.createDataFrame([(1, "hello", "en"), (1, "hello", "en")], "id long, text string, lang string")
    found = predict(docs, *learn(labelled)).collect()
    assert sorted(r.lang_pred for r in found) == ["en", "en", "und", "und", "und"]
    assert {r.lang_pred for r in predict(docs, *learn(labelled.limit(0))).collect()} == {"und"}
    assert predict(docs.limit(0), [], None).count() == 0
