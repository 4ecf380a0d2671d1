from pyspark.sql.functions import lit

from reachcast.frames import create_local_df
from reachcast.functions import json_values
from reachcast.sources import requests
from reachcast.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows


def expected_validation_results(data_dir):
    """Map each scoring request ID to its payload, parsed records and validation errors."""
    return {
        r["request_id"]: (
            r["payload"],
            *brute_force.parse_json_request(r["endpoint"], r["payload"]),
        )
        for r in read_rows(data_dir, "score_requests")
        if r["endpoint"] in ("/predict", "/predict_batch")
    }


def test_simple_batches_skip_variant_parsing_and_others_are_still_validated(
    spark, monkeypatch
):
    def make_batch(age="41", channel='"email"', extra=""):
        numeric_fields = (
            f'"age": {age}, "income": 5, "tenure": 0, "last_purchase_days":\t-7'
        )
        string_fields = f'"campaign_type": "", "campaign_channel": {channel}'
        return f'[{{{string_fields}, {numeric_fields},\n"avg_order_value" : 9{extra}}}]'

    def assert_matches_reference_parser(payloads):
        rows = [
            (key, "/predict_batch", payload) for key, payload in enumerate(payloads)
        ]
        df = create_local_df(
            spark, rows, "request_id bigint, endpoint string, payload string"
        )
        validated_df = requests.validate_requests(df)
        reference = {
            key: brute_force.parse_json_request(*request) for key, *request in rows
        }
        for index, extract in enumerate(
            (requests.accepted_records, requests.request_faults)
        ):
            expected = [
                (key, *row)
                for key, parsed in reference.items()
                for row in parsed[index]
            ]
            assert_same_rows(extract(validated_df).collect(), expected)

    # All payloads, including the malformed ones, are synthetic test data.
    fast_path_payloads = [
        f" {make_batch()[:-1]},{make_batch('-0')[1:]}\n",
        make_batch("9" * 18),
        make_batch(extra=', "age": 42'),
        *(
            make_batch(channel=text)
            for text in (r'"a\"\\\/\né😀"', '"メール"', '"1e5"')
        ),
    ]
    fallback_payloads = [
        *map(
            make_batch,
            ("041", "+41", "4.1e1", "41.0", "41.5", '"41"', "9" * 19, "null", "true"),
        ),
        *(make_batch(channel=text) for text in ("7", "'a'", '"a\tb"', r'"\x"', "{}")),
        *(
            make_batch(extra=extra)
            for extra in (",", ', "age": null', ', "Age": "old"')
        ),
        *(
            make_batch() + "]",
            make_batch()[1:-1],
            make_batch().replace('"income": 5, ', ""),
            "[]",
            "[{}]",
            None,
        ),
    ]
    assert_matches_reference_parser(fast_path_payloads + fallback_payloads)
    monkeypatch.setattr(json_values, "with_tagged_numbers", lambda text, tag: lit("?"))
    assert_matches_reference_parser(fast_path_payloads)
