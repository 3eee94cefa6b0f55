import random

from ledgerline.llm.quality import fit_quality, keep_good_documents, quality_scores, token_slots
from ledgerline.llm.toxicity import fit_toxicity, swap_changes, toxicity_score

WORDS = "river stone garden window paper music table bread cloud winter road letter".split()


def sentence(rng, *extra):
    words = rng.choices(WORDS, k=12) + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def test_quality_orders_grades_and_keeps_the_good(spark):
    rng = random.Random(1)
    rated = [(sentence(rng, *["!!"] * (4 * (3 - g))), g) for g in range(4) for _ in range(40)]
    rated += [("unrated", None), (None, 3)]
    model = fit_quality(spark.createDataFrame(rated, "text string, quality int"))
    assert list(model.grades) == [0, 1, 2, 3] and all(model.thresholds[:-1] < model.thresholds[1:])
    texts = [(sentence(rng, *["!!"] * n), n) for n in (0, 4, 8, 12)] + [(None, 99), ("", 99)]
    docs = spark.createDataFrame(texts, "text string, fp int")
    rows = docs.select("fp", quality_scores(model, 2)).select("fp", "`score(text)`.*").collect()
    grades = [r.expected_grade for r in rows if r.fp < 99]
    assert grades == sorted(grades, reverse=True)
    kept = keep_good_documents(docs.where("fp < 99"), model, 2, 0.5)
    assert sorted(r.fp for r in kept.collect()) == [0, 4] and kept.columns == docs.columns


def test_quality_with_one_grade_keeps_all(spark):
    model = fit_quality(spark.createDataFrame([("a", 1)], "text string, quality int"))
    docs = spark.createDataFrame([("b",), (None,)], "text string")
    assert keep_good_documents(docs, model, 1).count() == 2


def test_swaps_free_group_names_from_blame(spark):
    # made-up training texts in which one group's name goes along with the insults
    rng = random.Random(2)
    rows = [(sentence(rng, "idiot", "women"), 1) for _ in range(60)]
    rows += [(sentence(rng, "men") if i % 2 else sentence(rng), 0) for i in range(120)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    neutral = spark.createDataFrame(
        [("women river stone garden",), ("men river stone garden",), ("idiot river stone garden",)],
        "text string",
    )

    def scores(**options):
        model = fit_toxicity(labelled, **options)
        return [r[0] for r in neutral.select(toxicity_score(model)).collect()]

    plain, fair = scores(swap_penalty=0.0), scores()
    assert plain[0] - plain[1] > 0.3
    assert abs(fair[0] - fair[1]) < 0.1 and fair[2] > 0.5


def test_every_swap_is_penalised_by_itself(spark):
    # made-up training texts: one group's name goes with insults, another's with kind words,
    # so that the changes from a third one to them cancel out on average
    rng = random.Random(3)
    rows = [(sentence(rng, "muslim"), 1) for _ in range(60)]
    rows += [(sentence(rng, "christian"), 0) for _ in range(60)]
    rows += [(sentence(rng, "jewish"), i % 2) for i in range(60)]
    groups = [("muslim", "christian", "jewish")]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"), identity_terms=groups)
    names = spark.createDataFrame([(f"{n} river stone garden",) for n in groups[0]], "text string")
    scores = [r[0] for r in names.select(toxicity_score(model)).collect()]
    assert max(scores) - min(scores) < 0.1


def test_swap_changes_hold_both_words():
    changes = swap_changes("the old man and the man", [("man", "woman")], 1 << 16)
    assert len(changes) == 1 and abs(sum(changes[0]["values"]) - 0.5) < 1e-6
    assert swap_changes("", [("man", "woman")], 1 << 16) == []


def test_quality_reads_the_shape_of_whole_tokens():
    long = "a." * 100
    assert token_slots(long + "7", 1 << 15)[1] != token_slots(long + "b", 1 << 15)[1]


def test_toxicity_without_labels_is_undecided(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    model = fit_toxicity(empty)
    docs = spark.createDataFrame([("a",), (None,), ("",)], "text string")
    assert [r[0] for r in docs.select(toxicity_score(model)).collect()] == [0.5] * 3
