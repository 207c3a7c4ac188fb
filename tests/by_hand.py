"""Naive reference implementations used to verify the Spark code."""

import re
from fractions import Fraction

import pytest


def split_by_hand(line):
    tokens = re.sub("[a-z],", "", line.replace(", ", "|")).split(',"')
    while tokens and not tokens[-1]:
        tokens.pop()
    return [
        re.sub('["%]', "", token).strip("".join(map(chr, range(33))))
        for token in tokens
    ]


def csv_by_hand(line):
    fields, start, in_quotes = [], 0, False
    for position, char in enumerate(f"{line},"):
        is_quoted_field = line[start : start + 1] == '"'
        if is_quoted_field and char == '"':
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append(line[start:position])
            start = position + 1
        elif is_quoted_field and not in_quotes:
            return None
    return None if in_quotes else fields


def reference_sigma_clip(incomes):
    retained, iterations = list(map(Fraction, incomes)), 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((income - mean) ** 2 for income in retained) / len(retained)
        inliers = [
            income for income in retained if (income - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained):
            return (
                len(incomes),
                len(retained),
                iterations,
                pytest.approx(float(mean)),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1
