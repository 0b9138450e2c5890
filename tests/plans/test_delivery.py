"""Test the output written by the delivery jobs."""

import json
from collections import Counter
from decimal import Decimal
from operator import itemgetter

import pytest

from tablon.plans.delivery.batches import (
    advert_json_batches,
    deliver_advert_batches,
    replay_failed_batches,
)
from tablon.plans.delivery.documents import load_advert_documents
from tablon.plans.delivery.refusals import resend_refused_adverts
from tablon.sinks.versioned import read_published
from tests.support import brute_force
from tests.support.rows import (
    after_start,
    append_input_rows,
    rows_of,
    collect_sorted_tuples,
)


def read_lines(path) -> list[str]:
    return path.read_bytes().decode("utf-8").split("\n")[:-1]


def test_error_files_contain_each_failed_payload_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        deliver_advert_batches(spark, awkward_dir, str(tmp_path))
    files = list((tmp_path / "failed_batches").rglob("*.txt"))
    line_counts = Counter(
        (path.parents[1].name, line) for path in files for line in read_lines(path)
    )
    failed_lines = brute_force.failed_lines(awkward_dir)
    assert line_counts == Counter(
        (f"run_id={run_id}", line) for (run_id, _), line in failed_lines.items()
    )
    assert {"name=jsonError2024-05-01_09-30-00", "name=jsonErrorunknown"} <= {
        path.parent.name for path in files
    }

    rows_without_text = [
        (row["seq"], row["advert_bytes"])
        for row in brute_force.read_outbox(awkward_dir)
        if row["text"] is None
    ]
    assert (
        collect_sorted_tuples(
            read_published(spark, str(tmp_path), "adverts_without_text"),
            "seq",
            "advert_bytes",
        )
        == rows_without_text
    )


def test_identical_batches_are_replayed_until_delivered(spark, tmp_path):
    append_input_rows(
        tmp_path,
        "advert_outbox",
        [{"seq": seq, "run_id": 1, "advert_json": '{"id":\n7}'} for seq in range(4)],
    )
    append_input_rows(tmp_path, "crawl_runs", [])
    for delivered_batch, pending_batches in [(None, [0, 0, 1, 1]), (0, [1, 1])]:
        receipt = {
            "receipt_id": 1,
            "run_id": 1,
            "batch_no": delivered_batch,
            "sent_at": after_start(),
            "status": 200,
        }
        append_input_rows(
            tmp_path, "delivery_receipts", [] if delivered_batch is None else [receipt]
        )
        replay_failed_batches(spark, str(tmp_path), str(tmp_path), batch_size=2)
        resend_df = read_published(spark, str(tmp_path), "resend")
        assert collect_sorted_tuples(resend_df, "batch_no", "advert_key", "advert") == [
            (batch_no, "7", '{"id":7}') for batch_no in pending_batches
        ]


def test_replays_fetcher_error_files(spark, tmp_path):
    for table_name, rows in {
        "advert_outbox": [],
        "delivery_receipts": [],
        "crawl_runs": [{"run_id": 4}],
    }.items():
        append_input_rows(
            tmp_path, table_name, [row | {"started_at": after_start()} for row in rows]
        )
    error_dir = tmp_path / "results/notfound"
    error_dir.mkdir(parents=True)
    # The truncated line is synthetic test data.
    (error_dir / "jsonError2024-05-01_09-30-00.csv").write_text(
        '[{"id":"a"},5]\n[{"id":\n', "utf-8"
    )
    replayed_df = replay_failed_batches(
        spark, str(tmp_path), str(tmp_path), fetcher_folder=str(tmp_path)
    )
    assert collect_sorted_tuples(replayed_df) == [
        (4, None, 0, False, None),
        (4, None, 1, True, "a"),
        (4, None, 2, True, None),
    ]
    assert collect_sorted_tuples(
        read_published(spark, str(tmp_path), "unreadable_batches"), "line"
    ) == [('[{"id":',)]


@pytest.mark.usefixtures("as_if_huge")
def test_catalogue_export_round_trips_every_advert(spark, data_dir, tmp_path):
    batches = sorted(
        rows_of(advert_json_batches(spark, data_dir, str(tmp_path))),
        key=itemgetter("batch_no"),
    )
    documents = [
        {
            "id": advert["advert_id"],
            "typeId": advert["unit_type"],
            "transactions": [brute_force.only(advert, "operation", "price")],
            "address": advert["address"],
            "date": advert["published_on"] and advert["published_on"].isoformat(),
            "description": advert["description"],
        }
        for advert in sorted(
            brute_force.read_latest_observations(data_dir, "property_adverts"),
            key=itemgetter("advert_id"),
        )
    ]
    expected_chunks = [
        documents[start : start + 100] for start in range(0, len(documents), 100)
    ]
    assert [
        json.loads(batch["payload"], parse_float=Decimal) for batch in batches
    ] == expected_chunks
    assert [tuple(batch.values())[:4] for batch in batches] == [
        (batch_no, len(chunk), chunk[0]["id"], chunk[-1]["id"])
        for batch_no, chunk in enumerate(expected_chunks)
    ]
    output_lines = [
        line for path in tmp_path.rglob("*.txt") for line in read_lines(path)
    ]
    assert sorted(output_lines) == sorted(batch["payload"] for batch in batches)


def test_every_document_is_loaded_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    load_advert_documents(spark, awkward_dir, str(tmp_path))
    rows_by_validity = brute_force.group_by(
        brute_force.read_outbox(awkward_dir),
        lambda row: brute_force.validate_document(row["document"]) == "ok",
    )
    raw_columns = ("seq", "advert_json", "advert_bytes")
    adverts_df, quarantine_df = (
        read_published(spark, str(tmp_path), table_name)
        for table_name in ("adverts", "quarantine")
    )
    assert collect_sorted_tuples(adverts_df, "seq") == [
        (row["seq"],) for row in rows_by_validity[True]
    ]
    assert collect_sorted_tuples(quarantine_df, *raw_columns) == [
        itemgetter(*raw_columns)(row) for row in rows_by_validity[False]
    ]


def test_resends_only_adverts_rejected_by_latest_receipt_for_their_batch(
    spark, tmp_path
):
    def append_receipts_and_resend(*receipts: tuple):
        columns = ("receipt_id", "batch_no", "status", "rejected_ids")
        append_input_rows(
            tmp_path,
            "delivery_receipts",
            [
                dict(zip(columns, row), run_id=1, sent_at=after_start())
                for row in receipts
            ],
        )
        resent_df = resend_refused_adverts(
            spark, str(tmp_path), f"{tmp_path}/out", batch_size=2
        )
        return collect_sorted_tuples(
            resent_df, "seq", "receipt_id", "advert_key", "resend_batch_no"
        )

    # The truncated document is synthetic test data.
    texts = [
        '{"id": "a"}',
        None,
        '{"id":"b","id":"a"}',
        '{"id":7}',
        '{"id":"a"}',
        '{"id":"c"',
        '{"id":null}',
    ]
    append_input_rows(
        tmp_path,
        "advert_outbox",
        [
            {"seq": seq, "run_id": 1, "advert_json": text}
            for seq, text in enumerate(texts)
        ],
    )
    resent_rows = append_receipts_and_resend(
        (1, 0, 200, ["a", "a"]), (2, 1, 200, ["7", "A"]), (3, 2, 200, ["c", None])
    )
    assert resent_rows == [(0, 1, "a", 0), (2, 1, "a", 0), (3, 2, "7", 1)]
    payloads = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/out", "resend_batches"),
        "resend_batch_no",
        "payload",
    )
    assert payloads == [(0, f"[{texts[0]},{texts[2]}]"), (1, '[{"id":7}]')]
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/out", "unmatched_refusals"), "advert_key"
    ) == [("A",), ("c",)]
    assert append_receipts_and_resend((4, 0, 500, ["a"])) == [(3, 2, "7", 0)]
