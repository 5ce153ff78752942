"""Small, randomly generated test tables dominated by edge cases and deliberately corrupted values."""

import random
from datetime import date, datetime, timedelta

from tests.builders import bronze_card, card_html, page, request, silver_card

DAYS = [
    date(2026, 8, 30) + timedelta(offset)
    for offset in (0, 1, 2, 3, 7, 8, 33, 38, 39, 94, 95)
]
BAD_RUNS = [
    "20260230_000000",
    "00000101_000000",
    "20260901_240000",
    "20260901_000000\n",
    "２０２６0901_000000",
    "",
]
LISTS = [-3, 1, 2, 3, 2**62]
PRODUCTS = [
    "7",
    "007",
    " 7",
    "",
    "a",
    "A",
    "Ａ",
    "\U0001f4da",
    *(f"P{number}" for number in range(6)),
]
TITLES = [
    "Río Claro",
    " RÍO CLARO\u00a0",
    "Ri\u0301o, claro!",
    "Mar",
    "",
    "¿?",
    *(f"Tomo {n}" for n in range(90)),
]
NAMES = [
    "Ana Pérez",
    "ANA PÉREZ",
    "Ana Perez",
    "\tAna Pérez\u3000",
    " Eva Ruiz ",
    "",
    " ",
    "Ñu",
    "n/a",
    "*",
]
PRICES = [
    0,
    -5,
    1,
    2000,
    9990,
    10_000,
    10_000,
    10_000,
    10_001,
    50_000,
    65_536,
    2**31 - 1,
]
SEGMENTS = [
    *(
        "Sur",
        "Editorial 2000",
        "Nuevo Extremo",
        "",
        " ",
        "\u00a0Zig\t",
        "2021",
        "2020ª",
        "٢٠٢٠",
        "97895612",
    ),
    *(
        "1ª edición",
        "2a edicion",
        "3 Edición",
        "reedición",
        "Usado",
        "Usadoñ",
        "Como nuevo",
        "nuevo",
    ),
    *(
        "Tapa Dura",
        "Tapa\u00a0Blanda",
        "Rústica con Solapas",
        "Rústica con Solapasx",
        "Rústica",
        "Bolsillo",
    ),
]


def edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    silver = _silver(rng, 0.75)
    pages = _pages(rng)
    bronze = _bronze(rng)
    return {
        "silver_cards": _with_duplicates(rng, silver),
        "silver_reloads": _with_duplicates(rng, _silver(rng, 0.2)),
        "page_snapshots": _with_duplicates(rng, pages),
        "bronze_cards": _with_duplicates(rng, bronze),
        "run_requests": _requests(rng, pages, bronze, silver),
        "ranking_lists": [
            dict(
                list_id=1,
                url="u",
                store="norte",
                category="novela",
                active_from=date(1, 1, 1),
            ),
            dict(
                list_id=2,
                url="u",
                store="Sur",
                category=None,
                active_from=DAYS[1],
                active_to=DAYS[6],
            ),
            dict(
                list_id=3,
                url="u",
                store="unknown",
                category="",
                active_from=DAYS[5],
                active_to=DAYS[2],
            ),
            dict(
                list_id=4,
                url="u",
                store="norte",
                category="arte",
                active_from=DAYS[3],
                active_to=date.max,
            ),
        ],
        "book_master": [
            dict(
                id_libro=product,
                titulo_libro=" Viejo ",
                first_seen=rng.choice([None, *DAYS]),
                last_seen=last_seen,
            )
            for product, last_seen in zip(
                ["gone", *PRODUCTS[:8]], [None, DAYS[0], DAYS[-1], date.max] * 3
            )
        ],
        "author_pairs": [
            dict(
                pair_id=pair_id,
                autor_a=rng.choice(NAMES),
                autor_b=rng.choice(NAMES),
                queued_on=rng.choice(DAYS),
                same_person=rng.choice([0, 1, 7, None]),
            )
            for pair_id in range(60)
        ],
        "pages": [
            dict(page_id=page_id, html=html)
            for page_id, html in enumerate(
                [None, "", "<LI>a<li><A HREF=' x '>b &amp c</a></ul><li/><li><a href>"]
            )
        ],
    }


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    duplicated = (
        records
        + rng.sample(records, len(records) // 5)
        + records[:1] * (len(records) // 2)
    )
    return rng.sample(duplicated, len(duplicated))


def _snapshots(rng: random.Random, density: float) -> list[tuple[int, str, date]]:
    runs = [
        (f"{day:%Y%m%d}_{time}", day)
        for day in DAYS
        for time in ("000000", "003000", "235959")
    ]
    runs += [(run_id, rng.choice(DAYS)) for run_id in [*BAD_RUNS, "00010101_000000"]]
    return [
        (list_id, run_id, day)
        for list_id in LISTS
        for run_id, day in runs
        if rng.random() < density * 0.6
    ]


def _silver(rng: random.Random, density: float) -> list[dict]:
    cards, snapshot_cards = [], []
    for list_id, run_id, day in _snapshots(rng, density):
        if not snapshot_cards or rng.random() < 0.65:
            snapshot_cards = [
                silver_card(
                    ranking,
                    rng.choice(PRODUCTS) if rng.random() < 0.9 else f"once{len(cards)}",
                    titulo=rng.choice(TITLES),
                    autor=rng.choice(NAMES),
                    editorial=rng.choice([None, *NAMES]),
                    anio=rng.choice([0, 1, 2020, 9999]),
                    estado=rng.choice([None, "Nuevo", "n/a", "*"]),
                    tipo_libro=rng.choice(["n/a", "Rústica", "Pergamino"]),
                    precio_final=rng.choice(PRICES),
                    porcentaje_descuento=rng.choice(
                        [0, 0, -1, 19, 20, 79, 80, 81, 82, 100, 2**31 - 1]
                    ),
                    precio_antes=rng.choice(PRICES),
                )
                for ranking in rng.sample(
                    [-1, 0, 1, 2, 3, 4, 5, 6, 100, 101, 10**12], rng.randint(1, 9)
                )
            ]
        for card in snapshot_cards:
            ingestion_date = day if rng.random() < 0.95 else rng.choice(DAYS)
            cards.append(
                card
                | {
                    "list_id": list_id,
                    "run_id": run_id,
                    "fecha_ingesta": ingestion_date,
                }
            )
    return cards


def _bronze(rng: random.Random) -> list[dict]:
    def maybe_corrupt(invalid_values: list[str], valid_value: str) -> str:
        return rng.choice(invalid_values) if rng.random() < 0.06 else valid_value

    parseable_prices = [
        "15990",
        "$ 15.990",
        "15990.00",
        "-500",
        "0" * 30 + "7",
        "2147483647",
    ]
    unparseable_prices = ["", "Agotado", "2147483648", "9" * 50, "１５990", "²"]
    return [
        bronze_card(
            ranking,
            rng.choice(PRODUCTS),
            list_id=list_id,
            run_id=run_id,
            titulo=rng.choice(TITLES),
            autor=rng.choice(NAMES),
            metadatos=rng.choice([", ", ","]).join(
                rng.choices(SEGMENTS, k=rng.randint(0, 6))
            ),
            porcentaje_descuento=rng.choice(
                [None, "", "45% dcto", "-45%", "10,5%", "4５%", "9" * 12]
            ),
            precio_final=maybe_corrupt(
                unparseable_prices, rng.choice(parseable_prices)
            ),
            precio_antes=rng.choice([None, *parseable_prices, *unparseable_prices]),
            fecha_ingesta=maybe_corrupt(
                ["2026-02-30", "2026-9-01", "2026-09-01 ", "0000-01-01", ""],
                day.isoformat(),
            ),
        )
        for list_id, run_id, day in _snapshots(rng, 0.7)
        for ranking in range(1, rng.randint(2, 6))
    ]


def _pages(rng: random.Random) -> list[dict]:
    def generate_card() -> str:
        offer = rng.choice(
            [
                "",
                '<DIV class="x descuento-v2"><b>5%</b>\n <i>dcto</i></DIV><del>$ 1.990</del>',
            ]
        )
        price = "Agotado" if rng.random() < 0.05 else "990"
        metadata = ", ".join(rng.sample(SEGMENTS, 3))
        html = card_html(
            rng.choice(PRODUCTS),
            price,
            rng.choice(TITLES),
            rng.choice(NAMES),
            metadata,
            offer,
        )
        return (
            html.replace(rng.choice(["nombre", "autor", "data-precio"]), "x")
            if rng.random() < 0.06
            else html
        )

    return [
        page(
            list_id=list_id,
            run_id=run_id,
            attempt=attempt,
            fetched_at=_midnight(day)
            + timedelta(
                minutes=rng.choice([0, 15, 30]), microseconds=rng.randint(-1, 1)
            ),
            status=rng.choice([200] * 8 + [299, 199, 300, 503, None]),
            html=rng.choice(
                [
                    None,
                    "",
                    "<p>Hoy no</p>",
                    *["".join(generate_card() for _ in range(rng.randint(1, 5)))] * 12,
                ]
            ),
        )
        for list_id, run_id, day in _snapshots(rng, 0.6)
        for attempt in rng.sample([1, 2, 3, 10], rng.randint(1, 3))
    ]


def _requests(rng: random.Random, *stage_inputs: list[dict]) -> list[dict]:
    requests = []
    for stage, input_rows in zip(["bronze", "silver", "gold"], stage_inputs):
        for row in rng.choices(input_rows, k=70):
            lead_time = timedelta(
                minutes=rng.choice([0, 15, 30]),
                microseconds=rng.choice([-1, 0, 0, 1, 999]),
            )
            requests.append(
                request(
                    len(requests),
                    rng.choice([stage] * 8 + ["bronze", "gold", "Bronze", "platinum"]),
                    list_id=row["list_id"],
                    run_id=rng.choice([row["run_id"]] * 9 + [None]),
                    requested_at=row.get("fetched_at", _midnight(DAYS[0])) - lead_time,
                )
            )
    return requests


def _midnight(day: date) -> datetime:
    return datetime.combine(day, datetime.min.time())
