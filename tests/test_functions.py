"""Tests for the field parsers and other column functions, using hand-written cases."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from shelfwatch.functions import fields, text, times
from shelfwatch.functions.keys import member_key
from shelfwatch.schemas import TEXT, schema
from tests.builders import make_dataframe

METADATA = {
    "Sur, 2023, 1ª edición, Tapa Blanda, Nuevo": (
        "Sur",
        2023,
        "1ª edición",
        "Nuevo",
        "Tapa Blanda",
    ),
    "Sur, 2023, 1 Edición, Tapa Dura, Nuevo": (
        "Sur",
        2023,
        "n/a",
        "Nuevo",
        "Tapa Dura",
    ),
    "Sur, Rústica con Solapas, Como nuevo": (
        "Sur",
        0,
        "n/a",
        "Como nuevo",
        "Rústica con Solapas",
    ),
    "Editorial 2000, 2019, Rústica, Usado": (
        "Editorial 2000",
        2000,
        "n/a",
        "Usado",
        "Rústica",
    ),
    "Nuevo Rumbo, 2021, Tapa Dura, Usado": (
        "Nuevo Rumbo",
        2021,
        "n/a",
        "Nuevo",
        "Tapa Dura",
    ),
    "2022, 2a edicion, Tapa Blanda": ("2022", 2022, "2a edicion", None, "Tapa Blanda"),
    "Ediciones Z, 9789561234567, reedición": ("Ediciones Z", 0, "n/a", None, "n/a"),
    ", 2020, tapa blanda, nuevo": (None, 2020, "n/a", None, "n/a"),
    " , 2020": ("", 2020, "n/a", None, "n/a"),
    "\u00a0Sur\t, 2018, Tapa\u00a0Dura": ("Sur", 2018, "n/a", None, "n/a"),
    "Sur, 2020ª, Usadoñ": ("Sur", 0, "n/a", None, "n/a"),
    "Sur, ٢٠٢٠, 2021": ("Sur", 0, "n/a", None, "n/a"),
    "": (None, 0, "n/a", None, "n/a"),
    None: (None, 0, "n/a", None, "n/a"),
}
READABLE_PRICES = {
    "15990": 15990,
    "$ 15.990": 15990,
    "15990.00": 1599000,
    "-500": 500,
    "002147483647": 2**31 - 1,
}
UNREADABLE_PRICES = ["", "Agotado", "2147483648", "１５990", None]
INVALID_RUNS = [
    "20230229_000000",
    "00000101_000000",
    "20260101_240000",
    "20260101_000060",
    "20260101_000000\n",
    None,
]


def all_metadata_fields(metadata):
    parsers = (
        fields.publisher,
        fields.year,
        fields.edition,
        fields.condition,
        fields.binding,
    )
    return struct(*(parse(metadata) for parse in parsers))


CASES = {
    all_metadata_fields: METADATA,
    fields.sale_price: READABLE_PRICES | dict.fromkeys(UNREADABLE_PRICES),
    fields.previous_price: READABLE_PRICES | dict.fromkeys(UNREADABLE_PRICES, 0),
    fields.discount: {
        "45% dcto": 45,
        "100%": 100,
        "12,5%": 12,
        "-45%": 0,
        "4５%": 0,
        "x\n5": 0,
        "": 0,
        None: 0,
    },
    times.run_time: {
        "20240229_235959": datetime(2024, 2, 29, 23, 59, 59),
        "20260906_000000": datetime(2026, 9, 6),
        "15821010_120000": datetime(1582, 10, 10, 12),
    }
    | dict.fromkeys(INVALID_RUNS),
    times.is_valid_run: {"00010101_000000": True, "99991231_235959": True}
    | dict.fromkeys(INVALID_RUNS, False),
    times.strict_date: {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(
        [
            "2023-02-29",
            "2026-1-01",
            " 2026-01-01",
            "2026-01-01T00",
            "0000-01-01",
            "2026",
            None,
        ]
    ),
    text.trimmed: {
        "\u3000\n a  b\u00a0\u0085": "a  b",
        "\u200ba": "\u200ba",
        " à ": "à",
        "\t": "",
        None: None,
    },
    text.folded: {
        " ÑÚÑEZ,  Jose\u0301-2 ": "nunez jose 2",
        "¿?": "",
        "Straße": "straße",
        None: None,
    },
    # These surrogate keys must remain stable because existing lakes depend on them.
    member_key: {
        "": -7444071767201028348,
        "ana pérez": 8659866044879346339,
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    input_df = make_dataframe(
        spark, schema(raw=TEXT), ({"raw": raw} for raw in CASES[function])
    )
    assert (
        dict(input_df.select("raw", function(col("raw"))).collect()) == CASES[function]
    )
