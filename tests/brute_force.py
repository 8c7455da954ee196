"""Brute-force reference implementations that share no logic with the library."""

import json
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from tallyworks.plans.weather.payloads import PAYLOAD_FIELDS


def parse_reading(body: str) -> list | None:
    """Parse a response body into the values of a reading, or return None if it is invalid."""

    def require(condition: bool) -> None:
        if not condition:
            raise ValueError

    def get_typed_field(obj: dict, key: str, *allowed_types: type):
        require(obj.get(key) is None or type(obj[key]) in allowed_types)
        return obj.get(key)

    try:
        payload = json.loads(
            body, parse_float=Decimal, parse_constant=lambda _: require(False)
        )
        require(
            isinstance(payload, dict)
            and payload.get("name") is not None
            and payload.get("weather") != []
        )
        conditions = get_typed_field(payload, "weather", list) or [None]
        require(
            all(
                condition is None or isinstance(condition, dict)
                for condition in conditions
            )
        )
        objects_by_path = {
            name: get_typed_field(payload, name, dict)
            for name in ("main", "wind", "clouds", "sys")
        }
        objects_by_path |= {"": payload, "weather[0]": conditions[0]}

        values = []
        for _, path, field_type in PAYLOAD_FIELDS:
            parent_path, _, key = path.rpartition(".")
            value = get_typed_field(
                objects_by_path[parent_path] or {},
                key,
                *{"string": [str], "number": [int, Decimal]}.get(field_type, [int])
            )
            if field_type == "bigint":
                require(-(2**63) <= (value or 0) < 2**63)
                value = "{:02}:{:02} UTC".format(
                    *divmod((value or 0) % 86400 // 60, 60)
                )
            elif value is not None and field_type == "int":
                require(-(2**31) <= value < 2**31)
            elif value is not None and field_type == "number":
                require(abs(value) < Decimal("999.995"))
                value = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            values.append(value)
    except ValueError:
        return None
    return values


def predict_probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features @ coefficients[:-1] + coefficients[-1])))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method. Return the weights followed by the intercept."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1 / c] * features.shape[1] + [0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        p = predict_probabilities(features, coefficients)
        gradient = design_matrix.T @ (p - labels) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            design_matrix.T @ (design_matrix * (p * (1 - p))[:, None]) + penalty,
            gradient,
        )
    assert np.abs(gradient).max() < 1e-7
    return coefficients
