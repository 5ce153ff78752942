"""Check the Gold star schema built from a single hand-written snapshot."""

import pytest

from shelfwatch.operators.star import build_star, join_star
from shelfwatch.quality.snapshots import KeyCollisionError, require_distinct_keys
from shelfwatch.schemas import SILVER
from tests.builders import make_dataframe, silver_card
from tests.compare import rows


@pytest.fixture
def star(spark):
    cards = [
        silver_card(1, "P1", titulo="Uno", autor="Ana Pérez", editorial="Sur"),
        silver_card(2, "P2", titulo="Dos", autor="ANA PÉREZ ", editorial="SUR"),
        silver_card(3, "P3", titulo="Tres", autor="Ana Perez", editorial=None),
        silver_card(
            4, "P1", titulo="Uno (bolsillo)", autor="Luis Soto", editorial="Norte"
        ),
        silver_card(5, "P4", titulo=" Cuatro ", autor=" Eva Ruiz ", editorial="NORTE"),
    ]
    return build_star(make_dataframe(spark, SILVER, reversed(cards)))


def test_deduplicates_books_and_names_by_best_ranking(star):
    assert rows(
        join_star(star),
        "ranking",
        "id_libro",
        "titulo_libro",
        "nombre_autor",
        "nombre_editorial",
    ) == [
        (1, "P1", "Uno", "Ana Pérez", "Sur"),
        (2, "P2", "Dos", "Ana Pérez", "Sur"),
        (3, "P3", "Tres", "Ana Perez", None),
        (5, "P4", "Cuatro", None, "Norte"),
    ]


def test_dimensions_keep_unreferenced_members(star):
    assert rows(star["dim_editorial"], "nombre_editorial") == [
        ("Norte",),
        ("Sur",),
        (None,),
    ]
    authors = [name for (name,) in rows(star["dim_autor"], "nombre_autor")]
    assert authors == [
        " Eva Ruiz ",
        "ANA PÉREZ ",
        "Ana Perez",
        "Ana Pérez",
        "Luis Soto",
    ]


def test_surrogate_key_collision_fails_audit(spark):
    key_schema = "kind string, name_key string, key long"
    require_distinct_keys(
        spark.createDataFrame([("autor", "a", 1), ("editorial", "b", 1)], key_schema)
    )
    with pytest.raises(KeyCollisionError, match="autor key 1"):
        require_distinct_keys(
            spark.createDataFrame([("autor", "a", 1), ("autor", "b", 1)], key_schema)
        )
