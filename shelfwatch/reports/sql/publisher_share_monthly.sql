WITH slots AS (
    SELECT
        category, date_trunc('month', fecha_ingesta)::DATE AS month_start,
        coalesce(lower(trim(editorial, {{white_space}})), '') AS publisher,
        count(*) AS slots, count(DISTINCT id_producto) AS books
    FROM {{chart_rows}}
    GROUP BY ALL
),
shares AS (SELECT *, slots / sum(slots) OVER (PARTITION BY category, month_start) AS share FROM slots)
SELECT
    this.*, previous.share AS previous_share,
    sum(this.share * this.share) OVER (PARTITION BY this.category, this.month_start) AS concentration
FROM shares AS this
LEFT JOIN shares AS previous
    ON previous.category = this.category AND previous.publisher = this.publisher
    AND previous.month_start = this.month_start - INTERVAL 1 MONTH
