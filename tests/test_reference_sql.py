"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from pedalcast.plans import batch, features, feed, modeling, records
from tests.compare import assert_same_rows, duck_connection

PAIRS = {
    "cast_categoricals": (features.cast_categoricals, features.CAST_CATEGORICALS_SQL),
    "one_hot_season_weather": (features.one_hot_season_weather, features.ONE_HOT_SEASON_WEATHER_SQL),
    "rename_label": (features.rename_label, features.RENAME_LABEL_SQL),
    "datetime_parts": (features.datetime_parts, features.DATETIME_PARTS_SQL),
    "datetime_parts_ymd": (features.datetime_parts_ymd, features.DATETIME_PARTS_YMD_SQL),
    "datetime_validity": (features.datetime_validity, features.DATETIME_VALIDITY_SQL),
    "datetime_rebuild": (features.datetime_rebuild, features.DATETIME_REBUILD_SQL),
    "prepare_training_features": (features.prepare_training_features, features.PREPARE_TRAINING_FEATURES_SQL),
    "prepare_scoring_features": (features.prepare_scoring_features, features.PREPARE_SCORING_FEATURES_SQL),
    "assemble_features": (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    "string_index_holiday_workingday": (
        features.string_index_holiday_workingday,
        features.STRING_INDEX_HOLIDAY_WORKINGDAY_SQL,
    ),
    "string_index_all_categoricals": (
        features.string_index_all_categoricals,
        features.STRING_INDEX_ALL_CATEGORICALS_SQL,
    ),
    "one_hot_learned": (features.one_hot_learned, features.ONE_HOT_LEARNED_SQL),
    "feature_set_variants": (features.feature_set_variants, features.FEATURE_SET_VARIANTS_SQL),
    "drop_repeated_records": (records.drop_repeated_records, records.DROP_REPEATED_RECORDS_SQL),
    "validate_observations": (records.validate_observations, records.VALIDATE_OBSERVATIONS_SQL),
    "train_test_split_keyed": (records.train_test_split_keyed, records.TRAIN_TEST_SPLIT_KEYED_SQL),
    "preview_first_rows": (records.preview_first_rows, records.PREVIEW_FIRST_ROWS_SQL),
    "parse_feed_lines": (feed.parse_feed_lines, feed.PARSE_FEED_LINES_SQL),
    "quarantine_feed_lines": (feed.quarantine_feed_lines, feed.QUARANTINE_FEED_LINES_SQL),
    "feed_line_quality": (feed.feed_line_quality, feed.FEED_LINE_QUALITY_SQL),
    "unscorable_requests": (batch.unscorable_requests, batch.UNSCORABLE_REQUESTS_SQL),
    "station_share_of_demand": (modeling.station_share_of_demand, modeling.STATION_SHARE_OF_DEMAND_SQL),
    "rejects_by_reason": (batch.rejects_by_reason, batch.REJECTS_BY_REASON_SQL),
    "rejects_by_reason_and_month": (batch.rejects_by_reason_and_month, batch.REJECTS_BY_REASON_AND_MONTH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    query, sql = PAIRS[name]
    assert_same_rows(query(spark, folder), duck_connection(folder), sql)
