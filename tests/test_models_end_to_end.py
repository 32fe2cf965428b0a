"""The model search on real tables: relations every result must keep."""

import pytest
from railyard.plans import catalog as C


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return C.train_and_store(spark, sf001)


def test_search_chooses_one_setting_per_model(spark, sf001, trained):
    g = C.run_grid_search_cv(spark, sf001)
    chosen = g.where("chosen").groupBy("modele").count().collect()
    assert len(chosen) == 4 and all(r["count"] == 1 for r in chosen)


def test_stream_scoring_equals_batch(spark, sf001, trained):
    batch = C.run_frequency_scoring(spark, sf001)
    stream = C.run_predict_frequency(spark, sf001)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_importances(spark, sf001, trained):
    imp = C.run_feature_importance(spark, sf001).collect()
    assert imp[0].feature in ("distance_km", "duree_h", "service_type=Jour", "service_type=Nuit")
    rf = trained["results"]["random_forest"]["model"].stages[-1]
    assert abs(sum(rf.featureImportances.toArray()) - 1.0) < 1e-9
