"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

import json
import math
from decimal import Decimal

import numpy as np

from reachcast.models.imported_forest import INDICATORS, INPUT_NAMES
from reachcast.settings import FeatureConfig
from reachcast.sources.uploads import campaign_columns

FEATURES = FeatureConfig()


def auc(scores, labels):
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs (ties count half)."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def chi_square(size_a, opens_a, size_b, opens_b):
    """Return the Yates-corrected chi-square statistic, p-value and significance for a 2x2 table."""
    observed = np.array(
        [[opens_a, size_a - opens_a], [opens_b, size_b - opens_b]], float
    )
    margins = np.outer(observed.sum(axis=1), observed.sum(axis=0))
    if not margins.all():
        return None, None, None
    expected = margins / observed.sum()
    statistic = float(
        (np.maximum(abs(observed - expected) - 0.5, 0) ** 2 / expected).sum()
    )
    p_value = math.erfc(math.sqrt(statistic / 2))
    return statistic, p_value, p_value < 0.05


def _parse_bigint(text):
    digits = text[1:] if text[:1] in ("+", "-") else text
    is_integer = digits.isascii() and digits.isdigit()
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def parse_csv_line(line):
    """Parse a CSV line into fields, character by character. Return None if quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def parse_csv_file(text):
    """Return a file's header names and its records as dicts with ``row_no`` and ``malformed``."""
    lines = (text or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    header, *rows = [parse_csv_line(line) for line in lines if line] or [[]]
    records = []
    for row_no, fields in enumerate(rows, 1):
        is_malformed = fields is None or len(fields) != len(header)
        record = {
            "row_no": row_no,
            **dict.fromkeys(campaign_columns()),
            "malformed": is_malformed,
        }
        for name in campaign_columns():
            if (
                not is_malformed
                and name in header
                and (field := fields[header.index(name)])
            ):
                is_categorical = name in FEATURES.categorical
                record[name] = (
                    field
                    if is_categorical
                    else _parse_bigint(field.strip(" ").removesuffix(".0"))
                )
                record["malformed"] |= record[name] is None
        records.append(record)
    return header, records


def get_scorable_lines(text):
    """Return the records that can be scored, or None if the file lacks required columns."""
    header, records = parse_csv_file(text)
    if not {"customer_id", *FEATURES.names} <= set(header):
        return None
    required_cols = ["customer_id", *FEATURES.numeric]
    return [
        r
        for r in records
        if not r["malformed"] and all(r[n] is not None for n in required_cols)
    ]


def _parse_json_feature(name, value):
    if name in FEATURES.categorical:
        return value if isinstance(value, str) else None
    if isinstance(value, Decimal):
        return (
            _parse_bigint(str(int(value)))
            if value == value.to_integral_value()
            else None
        )
    return _parse_bigint(value) if isinstance(value, str) else None


def parse_json_request(endpoint, payload):
    """Return a request's typed records (empty if it is rejected) and its validation errors."""
    try:
        body = json.loads(
            payload, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return [], [(0, "", "bad_json")]
    if not isinstance(body, dict if endpoint == "/predict" else list) or body == []:
        return [], [(0, "", "bad_shape")]
    records, errors = [], []
    for record_no, item in enumerate([body] if endpoint == "/predict" else body, 1):
        if not isinstance(item, dict):
            errors.append((record_no, "", "bad_shape"))
            continue
        values = {
            name: _parse_json_feature(name, item.get(name)) for name in FEATURES.names
        }
        records.append((record_no, *values.values()))
        for name in (name for name, value in values.items() if value is None):
            errors.append(
                (record_no, name, "missing" if item.get(name) is None else "bad_type")
            )
    return ([] if errors else records), errors


def encode_features(customer):
    indicators = [customer[category] == level for category, level in INDICATORS]
    return [
        float(value)
        for value in [*(customer[name] for name in FEATURES.numeric), *indicators]
    ]


def exact_shapley_values(trees, inputs):
    """Return the base value, prediction and Shapley values by evaluating every feature subset."""
    n = len(INPUT_NAMES)
    subset_masks = np.arange(2**n)

    def evaluate_subtree(nodes, node_id):
        node = nodes[node_id]
        if node["feature"] is None:
            return np.full(len(subset_masks), node["n_opened"] / node["n_rows"])
        index = INPUT_NAMES.index(node["feature"])
        left = evaluate_subtree(nodes, node["left_child"])
        right = evaluate_subtree(nodes, node["right_child"])
        left_weight = nodes[node["left_child"]]["n_rows"] / node["n_rows"]
        taken_branch = left if inputs[index] <= node["threshold"] else right
        return np.where(
            subset_masks >> index & 1,
            taken_branch,
            left_weight * left + (1 - left_weight) * right,
        )

    values = np.mean([evaluate_subtree(tree["nodes"], 0) for tree in trees], axis=0)
    contributions = []
    for index in range(n):
        without_feature = subset_masks[subset_masks >> index & 1 == 0]
        weights = [
            1 / (n * math.comb(n - 1, int(mask).bit_count()))
            for mask in without_feature
        ]
        contributions.append(
            float(
                np.dot(
                    weights,
                    values[without_feature | 1 << index] - values[without_feature],
                )
            )
        )
    return float(values[0]), float(values[-1]), contributions
