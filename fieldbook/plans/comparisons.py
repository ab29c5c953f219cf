"""Before and after, home and away: players and programs under changed conditions.

Player totals over the two seasons' date ranges, the paired change of pitchers'
results when the pitch clock came in, and game and series statistics at home
against those after travel, as histograms on shared bins.

Scale notes: every rollup combines map-side, so a player or venue with a large
share of the rows crosses the shuffle as a few partial rows. Histogram bins come
from one small row per statistic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.codes import HIT_EVENTS
from fieldbook.functions.measures import ratio
from fieldbook.plans import softball
from fieldbook.sources.tables import read_table

SEASON_RANGES = {2022: ("2022-04-01", "2022-10-02"), 2023: ("2023-03-30", "2023-10-01")}
STRIKEOUTS = ("strikeout", "strikeout_double_play")
ONE_OUT = ("strikeout", "field_out", "force_out", "sac_fly", "sac_bunt")
TWO_OUTS = ("grounded_into_double_play", "double_play", "strikeout_double_play")
LEAST_OUTS, LEAST_PLATE_APPEARANCES = 90, 200

CLOCK_METRICS = (
    "k_percent", "bb_percent", "p_era", "p_earned_run", "p_opp_batting_avg", "whiff_percent", "hard_hit_percent",
    "fastball_avg_speed",
)
LEAST_INNINGS = 30


def player_totals(pitches: DataFrame) -> DataFrame:
    """Plate appearances and their results per season, role and player; ``qualified`` marks enough playing time."""
    season = F.lit(None).cast("int")
    for year, (start, end) in SEASON_RANGES.items():
        season = F.when(F.col("game_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")), year).otherwise(season)
    roles = [F.struct(F.lit(role).alias("role"), F.col(role).alias("player_id")) for role in ("pitcher", "batter")]
    rows = pitches.where((F.col("game_type") == "R") & F.col("events").isNotNull()).select(
        season.alias("season"), "events", F.explode(F.array(*roles)).alias("who")
    )
    events = F.col("events")
    outs = F.when(events.isin(*TWO_OUTS), 2).when(events.isin(*ONE_OUT), 1).otherwise(0)
    totals = rows.where("season is not null").groupBy("season", "who.role", "who.player_id").agg(
        F.count("*").alias("plate_appearances"),
        F.count_if(events.isin(*HIT_EVENTS)).alias("hits"),
        F.count_if(events == "home_run").alias("home_runs"),
        F.count_if(events == "walk").alias("walks"),
        F.count_if(events.isin(*STRIKEOUTS)).alias("strikeouts"),
        F.sum(outs).alias("outs"),
    )
    enough = F.when(F.col("role") == "pitcher", F.col("outs") >= LEAST_OUTS)
    return totals.withColumn("qualified", enough.otherwise(F.col("plate_appearances") >= LEAST_PLATE_APPEARANCES))


def paired_changes(seasons: DataFrame, before: int = 2022, after: int = 2023) -> DataFrame:
    """Per metric, mean change of the pitchers with both seasons, its standard error and t value.

    Rows that repeat a pitcher's season are averaged. Metrics without pairs have a row too.
    """
    metrics = F.explode(F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in CLOCK_METRICS)))
    rows = seasons.where((F.col("p_formatted_ip") >= LEAST_INNINGS) & F.col("year").isin(before, after))
    values = rows.select("player_id", "year", metrics.alias("m")).groupBy("player_id", "m.metric").agg(
        *(F.avg(F.when(F.col("year") == year, F.col("m.value"))).alias(name) for name, year in (("x", before), ("y", after)))
    )
    change = F.col("y") - F.col("x")
    pairs = values.where("x is not null and y is not null").groupBy("metric").agg(
        F.count("*").alias("n_pairs"),
        F.avg("x").alias(f"mean_{before}"),
        F.avg("y").alias(f"mean_{after}"),
        F.avg(change).alias("mean_change"),
        F.try_divide(F.stddev_samp(change), F.sqrt(F.count("*"))).alias("std_error"),
        F.count_if(change > 0).alias("n_rose"),
        F.count_if(change < 0).alias("n_fell"),
    )
    listed = seasons.sparkSession.createDataFrame([(c,) for c in CLOCK_METRICS], "metric string")
    return listed.join(pairs, "metric", "left").select(
        "metric",
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        f"mean_{before}",
        f"mean_{after}",
        "mean_change",
        "std_error",
        ratio("mean_change", "std_error").alias("t_value"),
        F.coalesce("n_rose", F.lit(0)).alias("n_rose"),
        F.coalesce("n_fell", F.lit(0)).alias("n_fell"),
    )


def venue_histograms(values: DataFrame, bins: int = 30) -> DataFrame:
    """Right-closed histograms of (statistic, distance, value) at home and away, on bins that both venues share."""
    venue = F.when(F.col("distance") == 0, "home").when(F.col("distance") > 0, "away")
    values = values.select("statistic", venue.alias("venue"), "value").where("venue is not null and value is not null")
    edges = values.groupBy("statistic").agg(F.min("value").alias("low"), F.max("value").alias("high")).select(
        "statistic",
        F.transform(
            F.sequence(F.lit(1), F.lit(bins)), lambda b: F.col("low") + b * (F.col("high") - F.col("low")) / F.lit(bins)
        ).alias("uppers"),
    )
    below = F.size(F.filter("uppers", lambda upper: upper < F.col("value")))
    counts = values.join(edges, "statistic").groupBy("statistic", "venue", F.least(below + 1, F.lit(bins)).alias("bin"))
    totals = values.groupBy("statistic", "venue").agg(F.count("*").alias("total"))
    grid = edges.select("statistic", "uppers", F.explode(F.array(F.lit("home"), F.lit("away"))).alias("venue")).select(
        "statistic", "venue", F.posexplode("uppers").alias("at", "upper")
    )
    grid = grid.select("statistic", "venue", (F.col("at") + 1).alias("bin"), "upper")
    n = F.coalesce("n", F.lit(0))
    return (
        grid.join(counts.agg(F.count("*").alias("n")), ["statistic", "venue", "bin"], "left")
        .join(totals, ["statistic", "venue"], "left")
        .select("statistic", "venue", "bin", "upper", n.alias("n"), ratio(n, "total").alias("share"))
    )


# --- jobs over a folder of tables -------------------------------------------------------------


def range_player_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batting and pitching totals of every player over the date ranges of two seasons."""
    return player_totals(read_table(spark, base_dir, "pitch_events"))


def pitch_clock_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired change of qualified pitchers' results from the last season without the pitch clock to the first with it."""
    return paired_changes(read_table(spark, base_dir, "pitcher_seasons"))


#: What is compared between venues: the job that has it, its distance, and the statistics by column.
VENUE_STATISTICS = (
    (softball.game_hitting_totals, "distance_miles", {"h": "h", "k": "k", "bb": "bb", "tb": "tb"}),
    (softball.game_pitching_totals, "distance_miles", {"so": "p_so", "bb": "p_bb", "ha": "p_ha"}),
    (softball.series_hitting_rates, "distance", {"ba": "ba", "obp": "obp", "slg": "slg"}),
    (softball.series_pitching_era, "distance", {"era": "era"}),
)


def home_away_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How game and series statistics are distributed at home and after travel."""
    parts = []
    for job, distance, names in VENUE_STATISTICS:
        pairs = [F.struct(F.lit(name).alias("statistic"), F.col(c).cast("double").alias("value")) for c, name in names.items()]
        parts.append(job(spark, base_dir).select(F.col(distance).alias("distance"), F.inline(F.array(*pairs))))
    return venue_histograms(reduce(DataFrame.unionByName, parts))


# --- reference SQL (DuckDB, over views named after the tables) --------------------------------

RANGE_PLAYER_TOTALS_SQL = """
WITH e AS (
  SELECT CASE WHEN game_date BETWEEN DATE '2022-04-01' AND DATE '2022-10-02' THEN 2022
              WHEN game_date BETWEEN DATE '2023-03-30' AND DATE '2023-10-01' THEN 2023 END AS season, pitcher, batter, events
  FROM pitch_events WHERE game_type = 'R' AND events IS NOT NULL),
r AS (SELECT season, 'pitcher' AS role, pitcher AS player_id, events FROM e
      UNION ALL SELECT season, 'batter', batter, events FROM e),
t AS (
  SELECT season, role, player_id, count(*) AS plate_appearances,
         count(*) FILTER (WHERE events IN ('single', 'double', 'triple', 'home_run')) AS hits,
         count(*) FILTER (WHERE events = 'home_run') AS home_runs,
         count(*) FILTER (WHERE events = 'walk') AS walks,
         count(*) FILTER (WHERE events IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
         sum(CASE WHEN events IN ('grounded_into_double_play', 'double_play', 'strikeout_double_play') THEN 2
                  WHEN events IN ('strikeout', 'field_out', 'force_out', 'sac_fly', 'sac_bunt') THEN 1 ELSE 0 END)::BIGINT AS outs
  FROM r WHERE season IS NOT NULL GROUP BY ALL)
SELECT *, CASE role WHEN 'pitcher' THEN outs >= 90 ELSE plate_appearances >= 200 END AS qualified FROM t
"""

PITCH_CLOCK_EFFECT_SQL = (
    "WITH v AS ("
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS metric, player_id, avg({c}) FILTER (WHERE year = 2022) AS x, avg({c}) FILTER (WHERE year = 2023) AS y "
        "FROM pitcher_seasons WHERE p_formatted_ip >= 30 GROUP BY player_id"
        for c in CLOCK_METRICS
    )
    + """),
p AS (SELECT metric, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS y, y - x AS d FROM v),
m AS (
  SELECT metric, count(d) AS n_pairs, avg(x) AS mean_2022, avg(y) AS mean_2023, avg(d) AS mean_change,
         stddev_samp(d) / sqrt(nullif(count(d), 0)) AS std_error,
         count(*) FILTER (WHERE d > 0) AS n_rose, count(*) FILTER (WHERE d < 0) AS n_fell
  FROM p GROUP BY metric)
SELECT metric, n_pairs, mean_2022, mean_2023, mean_change, std_error, mean_change / nullif(std_error, 0) AS t_value, n_rose, n_fell
FROM m
"""
)

HOME_AWAY_DISTRIBUTIONS_SQL = f"""
WITH gh AS ({softball.GAME_HITTING_TOTALS_SQL}), gp AS ({softball.GAME_PITCHING_TOTALS_SQL}),
sh AS ({softball.SERIES_HITTING_RATES_SQL}), sp AS ({softball.SERIES_PITCHING_ERA_SQL}),
a AS (
  SELECT unnest(['h', 'k', 'bb', 'tb']) AS statistic, distance_miles AS distance, unnest([h, k, bb, tb])::DOUBLE AS value FROM gh
  UNION ALL SELECT unnest(['p_so', 'p_bb', 'p_ha']), distance_miles, unnest([so, bb, ha])::DOUBLE FROM gp
  UNION ALL SELECT unnest(['ba', 'obp', 'slg']), distance, unnest([ba, obp, slg]) FROM sh
  UNION ALL SELECT 'era', distance, era FROM sp),
v AS (SELECT statistic, CASE WHEN distance = 0 THEN 'home' ELSE 'away' END AS venue, value
      FROM a WHERE distance >= 0 AND value IS NOT NULL),
r AS (SELECT statistic, min(value) AS low, max(value) AS high FROM v GROUP BY statistic),
g AS (SELECT statistic, venue, bin::INT AS bin, low + bin * (high - low) / 30 AS upper, low + (bin - 1) * (high - low) / 30 AS lower
      FROM r, (VALUES ('home'), ('away')) w(venue), range(1, 31) b(bin)),
c AS (SELECT g.statistic, g.venue, g.bin, any_value(g.upper) AS upper, count(v.value) AS n
      FROM g LEFT JOIN v ON v.statistic = g.statistic AND v.venue = g.venue
        AND (g.bin = 1 OR v.value > g.lower) AND (g.bin = 30 OR v.value <= g.upper)
      GROUP BY ALL)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY statistic, venue), 0) AS share FROM c
"""
