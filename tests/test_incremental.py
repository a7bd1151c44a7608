from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby

import pytest

from revmart.incremental.account_history import TRACKED_ATTRIBUTES, AccountHistory
from revmart.incremental.usage_corrections import CorrectedUsage
from tests.comparison import assert_rows
from tests.stops import SimulatedCrash, stopping_before

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)


def test_corrections_upsert_idempotently_and_skip_unaffected_partitions(
    spark, frame, tmp_path
):
    schema = "usage_id string, api_key_id string, usage_date date, units int, created_at date"
    null_key_row = ("u4", None, JAN, 4, JAN)
    first_batch = [
        ("u1", "k", JAN, 1, JAN),
        ("u2", "k", FEB, 2, FEB),
        ("u3", "l", FEB, 3, FEB),
        null_key_row,
    ]
    second_batch = [
        ("u0", "k", FEB, None, MAR),
        ("u9", "l", FEB, 9, None),
        ("u5", "k", None, 5, MAR),
        null_key_row,
    ]
    second_batch += [("u6", "k", MAR, 6, MAR), ("u7", "k", MAR, 7, MAR)] * 2
    corrected_usage = CorrectedUsage(spark, str(tmp_path))
    corrected_usage.merge(frame(schema, first_batch), 1)
    january_partition = corrected_usage.readings.partitions[202401]

    with stopping_before("readings"), pytest.raises(SimulatedCrash):
        corrected_usage.merge(frame(schema, second_batch), 2)
    for _ in range(2):
        corrected_usage = CorrectedUsage(spark, str(tmp_path))
        corrected_usage.merge(frame(schema, second_batch), 2)
        assert_rows(
            corrected_usage.after_load(2).select("usage_id", "units", "action"),
            [
                ("u1", 1, "kept"),
                ("u0", None, "updated"),
                ("u3", 3, "updated"),
                ("u7", 7, "inserted"),
            ],
        )
        assert_rows(
            corrected_usage.quarantine.read().select("usage_id"), [("u4",), ("u5",)]
        )
    assert corrected_usage.readings.partitions[202401] == january_partition


def reference_history(events):
    timelines = defaultdict(dict)
    for event in sorted(events, key=lambda event: event.account_key):
        if event.account_id is not None and event.valid_from:
            timelines[event.account_id][event.valid_from] = tuple(
                event[name] for name in TRACKED_ATTRIBUTES
            )
    versions = []
    for account_id, states in timelines.items():
        start_dates = [
            next(days) for _, days in groupby(sorted(states), key=states.get)
        ]
        end_dates = [start - timedelta(1) for start in start_dates[1:]] + [None]
        versions += [
            (account_id, start, end, end is None, *states[start])
            for start, end in zip(start_dates, end_dates)
        ]
    return versions


def test_account_history_is_independent_of_batching(spark, messy, tmp_path):
    events_df = messy["stg_accounts"]
    batches = [
        events_df.where(f"account_key % 3 = {remainder}") for remainder in range(3)
    ]
    AccountHistory(spark, str(tmp_path)).merge(batches[0])
    with stopping_before("events"), pytest.raises(SimulatedCrash):
        AccountHistory(spark, str(tmp_path)).merge(batches[1])
    for batch_df in (batches[1], batches[2], batches[0]):
        AccountHistory(spark, str(tmp_path)).merge(batch_df)
    assert_rows(
        AccountHistory(spark, str(tmp_path)).versions(),
        reference_history(events_df.collect()),
    )


def test_late_arriving_event_splits_collapsed_version(spark, frame, tmp_path):
    def make_batch(*events):
        df = frame("account_key int, valid_from date, segment string", list(events))
        null_columns = (
            f"string(NULL) AS {name}"
            for name in TRACKED_ATTRIBUTES
            if name != "segment"
        )
        return df.selectExpr("*", "'A' AS account_id", *null_columns)

    history = AccountHistory(spark, str(tmp_path))
    history.merge(make_batch((1, JAN, "SMB"), (2, MAR, "SMB")))
    assert history.versions().count() == 1
    history.merge(make_batch((3, FEB, None)))
    assert_rows(
        history.versions().select("valid_from", "valid_to", "segment"),
        [
            (JAN, date(2024, 1, 31), "SMB"),
            (FEB, date(2024, 2, 29), None),
            (MAR, None, "SMB"),
        ],
    )


def test_merge_rewrites_only_affected_account_timeline(spark, small, tmp_path):
    history = AccountHistory(spark, str(tmp_path))
    history.merge(small["stg_accounts"].where("account_key != 3"))
    existing_files = set(history.events.read().inputFiles())
    history.merge(small["stg_accounts"].where("account_key = 3"))
    new_files = set(history.events.read().inputFiles()) - existing_files
    assert_rows(spark.read.parquet(*new_files).select("account_id"), [("C",), ("C",)])
    assert history.versions().count() == 7
