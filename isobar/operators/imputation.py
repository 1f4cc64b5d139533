"""Filling missing weather codes from the other readings of the same row.

The model is a back-off table of the most frequent code per combination of
banded readings (visibility band, temperature, pressure and wind speed
bands), with coarser combinations used where a fine one was never seen. It
is learnt with grouped counts (partial aggregation on each executor; the
tables have one row per band combination, so they stay small however much
data is read) and applied with joins on the band keys. Choosing and checking
the model reads those counts too, so the readings are passed over once to learn
from them and once to fill them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.operators.enrich import lookup
from isobar.session import ensure_checkpoint_dir

CODE = "SignificantWeatherCode"

BANDS = ["vis_band", "temp_band", "pressure_band", "speed_band"]

# Back-off levels, finest first: each is a list of feature names.
LEVELS = [
    ["vis_band", "temp_band", "pressure_band", "speed_band"],
    ["vis_band", "temp_band", "pressure_band"],
    ["vis_band", "pressure_band"],
    ["vis_band"],
    [],
]


def features(enriched: DataFrame) -> DataFrame:
    """Banded readings used as predictors (null bands are a value of their own)."""
    return enriched.withColumns(
        {
            "vis_band": F.coalesce(F.col("VisibilityDescription"), F.lit("none")),
            "temp_band": F.coalesce(F.floor(F.col("ScreenTemperature") / 5).cast("string"), F.lit("none")),
            "pressure_band": F.coalesce(F.floor(F.col("Pressure") / 10).cast("string"), F.lit("none")),
            "speed_band": F.coalesce(F.floor(F.col("WindSpeed") / 10).cast("string"), F.lit("none")),
        }
    )


def _bucket(df: DataFrame, mod: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(mod))


def counts(enriched: DataFrame, mods: list[int]) -> DataFrame:
    """``n`` readings for each band combination, code and hash of the row modulo each of ``mods`` (bucket_<mod>), stored once."""
    ensure_checkpoint_dir(enriched.sparkSession)
    known = enriched.where(F.col(CODE).isNotNull())
    buckets = {f"bucket_{mod}": _bucket(known, mod) for mod in mods}
    return features(known).withColumns(buckets).groupBy(*BANDS, CODE, *buckets).agg(F.count("*").alias("n")).checkpoint()


# Readings with the codes' overall shares that are added to each band
# combination's own: a rare combination so departs from the overall mode only
# as far as its counts carry.
PRIOR_READINGS = 20.0


def _mode_per_key(known: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Per band combination the code with the largest weight: its own count and its share of PRIOR_READINGS."""
    counts = known.groupBy(*keys, CODE).agg(F.sum("n").alias("__n"))
    order: Column = F.struct(F.col("__n"), (-F.col(CODE)).alias("__neg_code"))
    if not keys:
        return counts.agg(F.max_by(F.col(CODE), order).alias(out))
    overall = known.groupBy(F.col(CODE).alias("__code")).agg(F.sum("n").alias("__all"))
    totals = overall.agg(F.sum("__all").alias("n"), F.max("__all").alias("most"))
    prior = F.lit(PRIOR_READINGS) / totals.select("n").scalar()
    counts = counts.join(overall, F.col(CODE) == F.col("__code")).withColumn("__n", F.col("__n") + prior * F.col("__all"))
    best = counts.groupBy(*keys).agg(F.max_by(F.col(CODE), order).alias(out), F.max("__n").alias("__weight"))
    # Where even the best code seen weighs less than the overall mode's share, the next level decides.
    return best.where(F.col("__weight") >= prior * totals.select("most").scalar()).drop("__weight")


def fit(known: DataFrame, levels: list[list[str]] = LEVELS) -> list[DataFrame]:
    """One table per back-off level of counted readings: band key to its most frequent code (ties to the smaller code)."""
    return [_mode_per_key(known, keys, f"__pred{i}") for i, keys in enumerate(levels)]


def predict(rows: DataFrame, model: list[DataFrame], levels: list[list[str]] = LEVELS) -> DataFrame:
    """Rows with bands, with ``imputed_code`` from the finest level that has a prediction, and that ``imputed_level``."""
    out, preds = rows, []
    for i, (keys, table) in enumerate(zip(levels, model)):
        if keys:
            out = out.join(table, on=keys, how="left")
            preds.append(F.col(f"__pred{i}"))
        else:
            preds.append(table.select(f"__pred{i}").scalar())
    level = F.coalesce(*[F.when(p.isNotNull(), F.lit(i)) for i, p in enumerate(preds)])
    drop = [f"__pred{i}" for i, keys in enumerate(levels) if keys]
    return out.withColumns({"imputed_code": F.coalesce(*preds), "imputed_level": level}).drop(*drop)


def _share(guess: Column) -> Column:
    """The share of counted readings whose code is guessed right."""
    right = (guess == F.col(CODE)).cast("double")
    return F.sum(right * F.col("n")) / F.sum(F.when(right.isNotNull(), F.col("n")))


def select_levels(known: DataFrame, validate_mod: int = 5) -> list[list[str]]:
    """Back-off chain chosen on held-out ones of the counted readings: the finest level whose validation
    accuracy is best (ties go to the coarser level), then the global mode.

    When the readings carry no signal about the code, this falls back to the
    most frequent code, which is the best constant guess.
    """
    bucket = F.col(f"bucket_{validate_mod}")
    train, check = known.where(bucket != 0), known.where(bucket == 0)
    best, best_acc = [[]], None
    for keys in reversed(LEVELS):
        chain = [keys, []] if keys else [[]]
        scored = predict(check, fit(train, levels=chain), levels=chain)
        row = scored.agg(_share(F.col("imputed_code")).alias("a"), F.sum("n").alias("n")).first()
        acc, n = row["a"] or 0.0, row["n"] or 1
        # A finer level must beat the current choice by two standard errors.
        margin = 0.0 if best_acc is None else 2.0 * (best_acc * (1.0 - best_acc) / n) ** 0.5
        if best_acc is None or acc > best_acc + margin:
            best, best_acc = chain, acc
    return best


def impute_missing(enriched: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Enriched rows without a weather code, with the imputed code and its label."""
    known = counts(enriched, [5])
    levels = select_levels(known)
    missing = features(enriched.where(F.col(CODE).isNull()))
    out = predict(missing, fit(known, levels=levels), levels=levels).drop(*BANDS)
    return lookup(out, weather_codes, "imputed_code", "code", "label", "imputed_weather_type")


def holdout_accuracy(enriched: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Accuracy on known codes held out by a hash of the row, beside the global-mode baseline."""
    known = counts(enriched, [5, holdout_mod])
    bucket = F.col(f"bucket_{holdout_mod}")
    train = known.where(bucket != 0)
    test = known.where(bucket == 0)
    levels = select_levels(train)
    scored = predict(test, fit(train, levels=levels), levels=levels)
    baseline = fit(train, levels=[[]])[0].select("__pred0").scalar()
    return scored.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("held_out"),
        _share(F.col("imputed_code")).alias("accuracy"),
        _share(baseline).alias("baseline_accuracy"),
    )
