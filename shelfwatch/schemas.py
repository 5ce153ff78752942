"""Schemas and keys for the input tables and the data lake layers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# A snapshot is one list captured by one run. It may take several fetch attempts and contains ranked cards.
SNAPSHOT_KEY = ["list_id", "run_id"]
FETCH_KEY = [*SNAPSHOT_KEY, "attempt"]
CARD_KEY = [*SNAPSHOT_KEY, "ranking"]
# A chart is the canonical ranking for a list on a given day.
CHART_KEY = ["list_id", "fecha_ingesta"]


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by `name=type` pairs."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


PAGE_SNAPSHOTS = schema(
    list_id=LONG,
    run_id=TEXT,
    attempt=INT,
    fetched_at=TIME,
    url=TEXT,
    status=INT,
    html=TEXT,
)

BRONZE = schema(
    list_id=LONG,
    run_id=TEXT,
    ranking=LONG,
    id_producto=TEXT,
    titulo=TEXT,
    autor=TEXT,
    metadatos=TEXT,
    porcentaje_descuento=TEXT,
    precio_final=TEXT,
    precio_antes=TEXT,
    fecha_ingesta=TEXT,
)

SILVER = schema(
    list_id=LONG,
    run_id=TEXT,
    ranking=LONG,
    id_producto=TEXT,
    titulo=TEXT,
    autor=TEXT,
    editorial=TEXT,
    anio=INT,
    edicion=TEXT,
    estado=TEXT,
    tipo_libro=TEXT,
    precio_final=INT,
    porcentaje_descuento=INT,
    precio_antes=INT,
    fecha_ingesta=DATE,
)

GOLD = {
    "dim_editorial": schema(
        list_id=LONG, run_id=TEXT, id_editorial=LONG, nombre_editorial=TEXT
    ),
    "dim_autor": schema(list_id=LONG, run_id=TEXT, id_autor=LONG, nombre_autor=TEXT),
    "dim_libro": schema(
        list_id=LONG,
        run_id=TEXT,
        id_libro=TEXT,
        titulo_libro=TEXT,
        id_autor=LONG,
        id_editorial=LONG,
    ),
    "fact_ranking": schema(
        list_id=LONG, run_id=TEXT, id_libro=TEXT, ranking=LONG, fecha_ranking=DATE
    ),
}

REJECTIONS = schema(
    stage=TEXT,
    list_id=LONG,
    run_id=TEXT,
    attempt=INT,
    url=TEXT,
    ranking=LONG,
    field=TEXT,
    raw_value=TEXT,
    reason=TEXT,
)

RANKING_LISTS = schema(
    list_id=LONG, url=TEXT, store=TEXT, category=TEXT, active_from=DATE, active_to=DATE
)

RUN_REQUESTS = schema(
    request_id=LONG, list_id=LONG, run_id=TEXT, stage=TEXT, requested_at=TIME
)

REWORKS = schema(
    request_id=LONG,
    list_id=LONG,
    run_id=TEXT,
    source_run_id=TEXT,
    outcome=TEXT,
    reason=TEXT,
)

BOOK_MASTER = schema(
    id_libro=TEXT,
    titulo_libro=TEXT,
    nombre_autor=TEXT,
    nombre_editorial=TEXT,
    first_seen=DATE,
    last_seen=DATE,
)

AUTHOR_PAIRS = schema(
    pair_id=LONG, autor_a=TEXT, autor_b=TEXT, queued_on=DATE, same_person=INT
)

WEB_PAGES = schema(page_id=LONG, url=TEXT, html=TEXT)

INPUT_TABLES = {
    "page_snapshots": PAGE_SNAPSHOTS,
    "bronze_cards": BRONZE,
    "silver_cards": SILVER,
    "silver_reloads": SILVER,
    "ranking_lists": RANKING_LISTS,
    "run_requests": RUN_REQUESTS,
    "book_master": BOOK_MASTER,
    "author_pairs": AUTHOR_PAIRS,
    "pages": WEB_PAGES,
}
