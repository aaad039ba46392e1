import pytest

from oracle import compare, duck
from tidewater.operators.ml import latest_model_path, model_load, model_quality, tune_regularisation
from tidewater.plans import heart, passengers

CASES = [
    (heart.heart_typed_rows, heart.HEART_TYPED_ROWS_SQL),
    (heart.cardiology_decode, heart.CARDIOLOGY_DECODE_SQL),
    (passengers.passenger_clean_rows, passengers.PASSENGER_CLEAN_ROWS_SQL),
    (passengers.passenger_split, passengers.PASSENGER_SPLIT_SQL),
    (passengers.passenger_preview, passengers.PASSENGER_PREVIEW_SQL),
    (passengers.passenger_index_features, passengers.PASSENGER_INDEX_FEATURES_SQL),
    (heart.heart_scaled_features, heart.HEART_SCALED_FEATURES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    compare(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    compare(query(spark, odd), duck(odd), sql)


def test_heart_svm_beats_majority(spark, sf001):
    acc, base = heart.heart_holdout_accuracy(spark, sf001)
    assert acc > base


def test_passenger_mlp_beats_majority_and_reloads(spark, sf001):
    trained = {r["passenger_id"]: r["prediction"] for r in passengers.passenger_survival_training(spark, sf001).collect()}
    reloaded = {r["passenger_id"]: r["prediction"] for r in passengers.passenger_model_reload(spark, sf001).collect()}
    assert trained == reloaded
    acc, base = passengers.passenger_holdout_accuracy(spark, sf001)
    assert acc > base


def test_tuning_chooses_one_regularisation_and_saves_its_model(spark, sf001, scratch):
    rows = heart.heart_model_tuning(spark, sf001, f"{scratch}/tuned").collect()
    best = max(rows, key=lambda r: (r["cv_accuracy"], r["regularisation"]))
    assert len(rows) >= 3 and 0.1 in {r["regularisation"] for r in rows}
    assert [r["regularisation"] for r in rows if r["chosen"]] == [best["regularisation"]]
    assert all((r["held_out_accuracy"] is not None) == r["chosen"] for r in rows)
    saved = model_quality(spark, f"{scratch}/tuned").collect()
    assert [r["accuracy"] for r in saved] == [best["held_out_accuracy"]] and best["held_out_accuracy"] > saved[0]["majority_share"]
    assert model_load(latest_model_path(spark, f"{scratch}/tuned")).stages[-1].getRegParam() == best["regularisation"]


def test_folds_do_not_depend_on_partitions(spark, sf0001):
    train = heart.complete(heart.heart_typed_rows(spark, sf0001), heart.FEATURES + [heart.LABEL])
    tried = [
        tune_regularisation(rows, heart.svc_recipe(heart.FEATURES, heart.LABEL), heart.LABEL, "reading_id", [0.1, 1.0, 0.1], folds=2)[1]
        for rows in (train, train.repartition(3))
    ]
    assert [r[0] for r in tried[0]] == [1.0, 0.1]
    assert all(abs(a[1] - b[1]) < 0.02 for a, b in zip(*tried, strict=True))
