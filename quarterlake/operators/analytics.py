"""Reports over the current stored facts and the registry.

Every function takes ``current`` (the clean current facts) and, where a state or
category is needed, ``registry`` (the operator dimension, one row per cnpj).
Global figures such as the grand total or the overall mean enter as scalar
subqueries: they are computed once with a partial aggregate and compared inside
the same scan, with no join. Top-k steps use ordered limits, which keep a
partial top-k per partition before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.amounts import round_cents
from quarterlake.functions.periods import ordinal_label, period_ordinal
from quarterlake.operators.ranking import top_per_group


def _dim(registry: DataFrame, *cols: str) -> DataFrame:
    return registry.select("cnpj", *cols)


def _with_state(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Facts joined to the registry state, rows without a state left out."""
    return current.join(_dim(registry, "uf"), "cnpj").filter(F.col("uf").isNotNull())


def _share(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half-up to 2 places; 0 when whole is not above 0."""
    return F.when(whole > 0, F.round(part * F.lit(100) / whole, 2)).otherwise(F.lit(0)).cast("double")


def growth_all(current: DataFrame) -> DataFrame:
    """Growth between each operator's own first and last stored quarter (at least two)."""
    o = period_ordinal(F.col("ano"), F.col("trimestre"))
    per = (current.withColumn("_o", o).groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("num_trimestres"),
        F.max("razao_social").alias("razao_social"),
        F.min_by("valor_despesas", "_o").alias("despesa_inicial"),
        F.max_by("valor_despesas", "_o").alias("despesa_final"),
        F.min("_o").alias("_first"), F.max("_o").alias("_last")))
    eligible = per.filter((F.col("num_trimestres") >= 2) & (F.col("despesa_inicial") > 0)
                          & (F.col("despesa_final") > 0))
    pct = (F.col("despesa_final") - F.col("despesa_inicial")) * F.lit(100) / F.col("despesa_inicial")
    return eligible.select(
        "cnpj", "razao_social",
        F.col("despesa_inicial").cast("decimal(15,2)").alias("despesa_inicial"),
        F.col("despesa_final").cast("decimal(15,2)").alias("despesa_final"),
        round_cents(pct).alias("crescimento_percentual"),
        F.col("num_trimestres").cast("bigint").alias("num_trimestres"),
        ordinal_label(F.col("_first")).alias("first_period"), ordinal_label(F.col("_last")).alias("last_period"))


def top_growth(current: DataFrame, k: int = 5) -> DataFrame:
    """The k operators with the largest rounded growth percentage; ties by cnpj."""
    return (growth_all(current)
            .orderBy(F.col("crescimento_percentual").desc(), F.col("cnpj").asc())
            .limit(k)
            .select("razao_social", "cnpj", "despesa_inicial", "despesa_final", "crescimento_percentual"))


def top_growth_by_state(current: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the k operators with the largest rounded growth."""
    g = growth_all(current).join(_dim(registry, "uf"), "cnpj").filter(F.col("uf").isNotNull())
    ranked = top_per_group(g, ["uf"], [F.col("crescimento_percentual").desc(), F.col("cnpj").asc()], k)
    return ranked.select("uf", F.col("posicao").cast("int"), "cnpj", "razao_social", "crescimento_percentual")


def _state_figures(current: DataFrame, registry: DataFrame) -> DataFrame:
    return _with_state(current, registry).groupBy("uf").agg(
        F.sum("valor_despesas").alias("_sum"),
        F.count_distinct("cnpj").alias("num_operadoras"),
        F.count(F.lit(1)).alias("num_registros"))


def state_distribution(current: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest totals; mean per operator-quarter row."""
    return (_state_figures(current, registry)
            .orderBy(F.col("_sum").desc(), F.col("uf").asc()).limit(k)
            .select("uf", F.col("_sum").cast("decimal(20,2)").alias("total_despesas"),
                    round_cents(F.col("_sum") / F.col("num_registros"), 15).alias("media_por_operadora"),
                    F.col("num_operadoras").cast("bigint"),
                    F.col("num_registros").cast("bigint").alias("num_registros_trimestrais")))


def approx_state_distribution(current: DataFrame, registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Every state: exact total and rows, HyperLogLog++ estimate of distinct operators."""
    return _with_state(current, registry).groupBy("uf").agg(
        F.sum("valor_despesas").cast("decimal(20,2)").alias("total_despesas"),
        F.count(F.lit(1)).alias("num_registros"),
        F.approx_count_distinct("cnpj", rsd).cast("double").alias("num_operadoras_aprox"))


def _mean_parts(current: DataFrame) -> tuple[Column, Column]:
    stats = current.agg(F.sum("valor_despesas").alias("t"), F.count(F.lit(1)).alias("n"))
    return stats.select("t").scalar(), stats.select("n").scalar()


def above_average_list(current: DataFrame, min_quarters: int = 2) -> DataFrame:
    """(cnpj, razao_social) groups above the overall mean in at least ``min_quarters`` quarters.

    A row is above the exact mean when valor * n > total, so no rounded mean is
    ever compared.
    """
    total, n = _mean_parts(current)
    above = current.filter(F.col("valor_despesas") * n > total)
    return (above.groupBy("cnpj", "razao_social")
            .agg(F.count_distinct("ano", "trimestre").alias("trimestres_acima_media"))
            .filter(F.col("trimestres_acima_media") >= min_quarters))


def above_average_count(current: DataFrame, min_quarters: int = 2) -> DataFrame:
    """One row: qualifying groups and the overall mean rounded half-up to cents."""
    total, n = _mean_parts(current)
    qualifying = above_average_list(current, min_quarters).agg(F.count(F.lit(1)).alias("c"))
    return qualifying.select(
        F.col("c").cast("bigint").alias("total_operadoras"),
        F.when(n > 0, round_cents(total / n, 15)).alias("media_geral_despesas"))


def top_operators(current: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """The k (cnpj, razao_social) groups with the largest totals, with rank and state."""
    top = (current.groupBy("cnpj", "razao_social")
           .agg(F.sum("valor_despesas").cast("decimal(20,2)").alias("total_despesas"))
           .orderBy(F.col("total_despesas").desc(), "cnpj", "razao_social").limit(k))
    ranked = top.withColumn("posicao", F.row_number().over(
        Window.orderBy(F.col("total_despesas").desc(), "cnpj", "razao_social")).cast("int"))
    # Only the k looked-up states leave the registry scan: the k tax ids are
    # broadcast (k rows by construction) into a semi-join.
    states = _dim(registry, "uf").join(F.broadcast(ranked.select("cnpj")), "cnpj", "left_semi")
    return (ranked.join(states, "cnpj", "left")
            .select("posicao", "cnpj", "razao_social", "total_despesas", "uf"))


def state_shares(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Every state's total, operators and share of the grand total (all facts)."""
    grand = current.agg(F.sum("valor_despesas").alias("g")).scalar()
    return (_state_figures(current, registry)
            .select("uf", F.col("_sum").cast("decimal(20,2)").alias("total_despesas"),
                    F.col("num_operadoras").cast("bigint"),
                    _share(F.col("_sum"), F.coalesce(grand, F.lit(0))).alias("percentual"))
            .orderBy(F.col("total_despesas").desc(), "uf"))


def overview(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered operators, total and unrounded mean expense, stored rows."""
    operators = registry.agg(F.count(F.lit(1))).scalar()
    return current.agg(F.sum("valor_despesas").alias("_s"), F.count(F.lit(1)).alias("_n")).select(
        operators.cast("bigint").alias("total_operadoras"),
        F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(20,2)").alias("total_despesas"),
        F.when(F.col("_n") > 0, (F.col("_s") / F.col("_n")).cast("double"))
        .otherwise(F.lit(0.0)).alias("media_despesas"),
        F.col("_n").cast("bigint").alias("total_registros"))


def statistics_document(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Overview, top operators and state shares as one nested row."""
    top = top_operators(current, registry).agg(F.sort_array(F.collect_list(F.struct(
        "posicao", "cnpj", "razao_social", "total_despesas", "uf"))).alias("a")).scalar()
    shares = state_shares(current, registry).agg(F.collect_list(F.struct(
        "uf", "total_despesas", "num_operadoras", "percentual")).alias("a"))
    ordered = shares.select(F.array_sort("a", lambda x, y: F.when(x.total_despesas > y.total_despesas, -1)
                                         .when(x.total_despesas < y.total_despesas, 1)
                                         .when(x.uf < y.uf, -1).when(x.uf > y.uf, 1)
                                         .otherwise(0)).alias("a")).scalar()
    return overview(current, registry).select(
        F.struct("total_operadoras", "total_despesas", "media_despesas", "total_registros").alias("gerais"),
        top.alias("top_operadoras"), ordered.alias("distribuicao_uf"))


def period_totals(current: DataFrame) -> DataFrame:
    """Per quarter: total, distinct operators, rows and mean per row."""
    return current.groupBy("ano", "trimestre").agg(
        F.sum("valor_despesas").alias("_s"), F.count_distinct("cnpj").alias("num_operadoras"),
        F.count(F.lit(1)).alias("num_registros")).select(
        "ano", "trimestre", F.col("_s").cast("decimal(20,2)").alias("total_despesas"),
        "num_operadoras", "num_registros",
        round_cents(F.col("_s") / F.col("num_registros"), 15).alias("media_despesas"))


def quarterly_state_totals(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Per quarter and state: total, distinct operators and rows."""
    return _with_state(current, registry).groupBy("ano", "trimestre", "uf").agg(
        F.sum("valor_despesas").cast("decimal(20,2)").alias("total_despesas"),
        F.count_distinct("cnpj").alias("num_operadoras"),
        F.count(F.lit(1)).alias("num_registros"))


def modality_totals(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Per operator category (NULL for none or unmatched): totals, counts and share."""
    grand = current.agg(F.sum("valor_despesas").alias("g")).scalar()
    return (current.join(_dim(registry, "modalidade"), "cnpj", "left").groupBy("modalidade").agg(
        F.sum("valor_despesas").alias("_s"), F.count_distinct("cnpj").alias("num_operadoras"),
        F.count(F.lit(1)).alias("num_registros"))
        .select("modalidade", F.col("_s").cast("decimal(20,2)").alias("total_despesas"),
                "num_operadoras", "num_registros",
                _share(F.col("_s"), F.coalesce(grand, F.lit(0))).alias("percentual")))


def rank_by_quarter(current: DataFrame, k: int = 10) -> DataFrame:
    """Per quarter, the k largest rows; ties by cnpj."""
    ranked = top_per_group(current, ["ano", "trimestre"],
                           [F.col("valor_despesas").desc(), F.col("cnpj").asc()], k)
    return ranked.select("ano", "trimestre", F.col("posicao").cast("int"), "cnpj", "razao_social",
                         "valor_despesas")


def summary_table(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (razao_social, state or 'N/A'): total, mean, deviation (NULL for one row), rows."""
    joined = current.join(_dim(registry, "uf"), "cnpj", "left").withColumn(
        "uf", F.coalesce(F.col("uf"), F.lit("N/A")))
    return joined.groupBy("razao_social", "uf").agg(
        F.sum("valor_despesas").alias("_s"), F.stddev_samp("valor_despesas").alias("_sd"),
        F.count(F.lit(1)).alias("_n")).select(
        "razao_social", "uf", F.col("_s").cast("decimal(20,2)").alias("total_despesas"),
        round_cents(F.col("_s") / F.col("_n"), 15).alias("media_despesas"),
        F.round(F.col("_sd"), 2).cast("decimal(15,2)").alias("desvio_padrao"),
        F.col("_n").cast("int").alias("num_registros"))


def operator_totals(current: DataFrame) -> DataFrame:
    return current.groupBy("cnpj").agg(F.sum("valor_despesas").alias("_s"),
                                       F.count(F.lit(1)).alias("_n"))


def operator_profiles(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registered operator with its stored total and number of stored quarters."""
    return registry.join(operator_totals(current), "cnpj", "left").select(
        "cnpj", "registro_ans", "razao_social", "modalidade", "uf",
        F.coalesce(F.col("_s"), F.lit(0)).cast("decimal(20,2)").alias("total_despesas"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("num_trimestres"))


def history_positions(current: DataFrame, page_size: int = 10) -> DataFrame:
    """Each stored quarter numbered per operator from newest to oldest, with its page.

    The window is per tax id, and current facts hold at most one row per quarter
    of a tax id, so no window partition outgrows the number of quarters.
    """
    w = Window.partitionBy("cnpj").orderBy(F.col("ano").desc(), F.col("trimestre").desc())
    pos = F.row_number().over(w)
    return current.select("id", "cnpj", "trimestre", "ano", "valor_despesas", "razao_social",
                          pos.cast("bigint").alias("posicao")).withColumn(
        "pagina", F.ceil(F.col("posicao") / F.lit(page_size)).cast("bigint"))
