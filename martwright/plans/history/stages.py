"""Sales pipeline stage analytics: transitions, durations, funnel conversion and win probability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import MICROS_PER_DAY, elapsed_micros
from martwright.functions.decimals import ratio, sum_if
from martwright.operators.joins import broadcast_if_small
from martwright.operators.markov import compute_absorption_probabilities
from martwright.operators.quantiles import percentile, with_cumulative_counts
from martwright.operators.windows import Lead, Lag, RunningSum, SkewAwareWindows
from martwright.plans.deals.enrichment import OPEN, WON
from martwright.plans.history.versions import build_deal_timelines
from martwright.sources.raw import read_raw


def get_stage_entries(timelines: SkewAwareWindows) -> SkewAwareWindows:
    """Return the versions in which a deal entered a stage. ``from_stage_id`` is null for its first stage."""
    return (
        timelines.where("deal_stage_id is not null")
        .select("valid_from", "deal_stage_id")
        .with_windows(["valid_from"], from_stage_id=Lag("deal_stage_id"))
        .where("deal_stage_id is distinct from from_stage_id")
    )


def count_transitions(timelines: SkewAwareWindows, stages: DataFrame) -> DataFrame:
    """Count transitions and distinct deals per stage pair, with stage labels and transition direction."""

    def build_lookup(side: str) -> DataFrame:
        return stages.select(
            F.col("deal_stage_id").alias(f"{side}_stage_id"),
            F.struct("*").alias(f"{side}_stage"),
        )

    counts = (
        get_stage_entries(timelines)
        .rows()
        .where("from_stage_id is not null")
        .groupBy("from_stage_id", F.col("deal_stage_id").alias("to_stage_id"))
        .agg(F.count("*").alias("moves"), F.count_distinct("deal_id").alias("deals"))
        .withColumn(
            "move_share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_stage_id")),
        )
    )
    labelled = counts.join(build_lookup("from"), "from_stage_id", "left").join(
        build_lookup("to"), "to_stage_id", "left"
    )
    return labelled.selectExpr(
        "from_stage_id",
        "to_stage_id",
        "from_stage.stage_label as from_label",
        "to_stage.stage_label as to_label",
        """case
            when from_stage is null or to_stage is null then 'unknown'
            when from_stage.pipeline_id != to_stage.pipeline_id then 'across'
            when from_stage.display_order < to_stage.display_order then 'forward'
            else 'backward'
        end as direction""",
        "moves",
        "deals",
        "move_share",
    )


def compute_stage_durations(timelines: SkewAwareWindows) -> DataFrame:
    """Count the visits to each stage and compute their exact mean, median and p90 duration in days."""
    visits = (
        get_stage_entries(timelines)
        .with_windows(["valid_from"], left_at=Lead("valid_from"))
        .rows()
    )
    duration_days = elapsed_micros("valid_from", "left_at") / MICROS_PER_DAY
    duration_counts = visits.groupBy("deal_stage_id", duration_days.alias("days")).agg(
        F.count("*").alias("stays")
    )
    finished_count = sum_if(F.isnotnull("days"), F.col("stays"))
    return (
        with_cumulative_counts(duration_counts, ["deal_stage_id"], "days", "stays")
        .groupBy("deal_stage_id")
        .agg(
            finished_count.alias("finished_stays"),
            sum_if(F.isnull("days"), F.col("stays")).alias("ongoing_stays"),
            ratio(F.sum(F.col("days") * F.col("stays")), finished_count).alias(
                "average_days"
            ),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
        )
    )


def build_funnel(timelines: SkewAwareWindows, stages: DataFrame) -> DataFrame:
    """For each non-closing stage in ``stages``, count the deals that reached it, advanced past it and were won.

    Each deal is counted once per sales pipeline, at its furthest stage. The counts are then accumulated
    in reverse stage order, so a skipped stage counts as reached.
    """
    open_stages = stages.where("not is_closing")
    position_keys = ["pipeline_id", "display_order"]
    stage_positions = broadcast_if_small(
        open_stages.select("deal_stage_id", *position_keys)
    )

    def get_furthest_stages(versions: DataFrame) -> DataFrame:
        visits = versions.groupBy("deal_id", "deal_stage_id").agg(
            F.expr("max((valid_from, deal_status)) as last")
        )
        # Keep unmatched stages under a null pipeline_id, since they may include the deal's latest version.
        return (
            visits.join(stage_positions, "deal_stage_id", "left")
            .groupBy("deal_id", "pipeline_id")
            .agg(
                F.max("display_order").alias("display_order"),
                F.max("last").alias("last"),
            )
            .withColumn(
                "is_won",
                F.max("last").over(Window.partitionBy("deal_id"))["deal_status"] == WON,
            )
        )

    furthest_stages = timelines.transform(get_furthest_stages).rows()
    counts = furthest_stages.groupBy(position_keys).agg(
        F.count("*").alias("deals"), F.count_if("is_won").alias("wins")
    )

    current_and_later_window = Window.partitionBy("pipeline_id").orderBy(
        F.desc("display_order")
    )
    later_window = current_and_later_window.rangeBetween(Window.unboundedPreceding, -1)
    funnel = open_stages.unionByName(counts, allowMissingColumns=True).select(
        "deal_stage_id",
        "pipeline_id",
        "stage_label",
        "display_order",
        F.coalesce(F.sum("deals").over(current_and_later_window), F.lit(0)).alias(
            "reached_deals"
        ),
        F.coalesce(F.sum("deals").over(later_window), F.lit(0)).alias("advanced_deals"),
        F.coalesce(F.sum("wins").over(current_and_later_window), F.lit(0)).alias(
            "won_deals"
        ),
    )
    rates = {
        "advance_rate": ratio("advanced_deals", "reached_deals"),
        "win_rate": ratio("won_deals", "reached_deals"),
    }
    return funnel.where("deal_stage_id is not null").withColumns(rates)


def count_transitions_until_close(timelines: SkewAwareWindows) -> DataFrame:
    """Count stage transitions up to each deal's first close, as input for ``compute_absorption_probabilities``."""
    closed_flag = (F.col("deal_status") != OPEN).cast("int").alias("closes")
    versions_until_close = (
        timelines.select("valid_from", "deal_stage_id", "deal_status", closed_flag)
        .where("closes = 1 or deal_stage_id is not null")
        .with_windows(
            ["valid_from"],
            came_from=Lag("deal_stage_id"),
            closings=RunningSum("closes"),
        )
        .rows()
        .where("closings = closes")
    )
    counts = versions_until_close.groupBy(
        "came_from", F.expr("if(closes = 0, deal_stage_id, null) as stage")
    ).agg(
        F.count("*").alias("arrivals"),
        F.count_if(F.col("deal_status") == WON).alias("wins"),
    )
    # The second stacked row includes the stage as a state even if it has no outgoing transitions yet.
    transitions = counts.where("came_from is distinct from stage").selectExpr(
        "stack(2, came_from, stage, arrivals, wins, stage, null, 0L, 0L) as (state, next_state, moves, goals)"
    )
    return transitions.where("state is not null")


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deal transitions between stages, with stage labels and the direction of each transition."""
    timelines = build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    return count_transitions(timelines, read_raw(spark, data_dir, "deal_stages"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long deals stay in each stage. A deal's latest visit is ongoing and has no duration."""
    return compute_stage_durations(
        build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales funnel: how many deals reached each stage, advanced past it and were eventually won."""
    timelines = build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
    return build_funnel(timelines, read_raw(spark, data_dir, "deal_stages"))


def stage_win_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's win probability from observed transitions, to validate the configured probabilities."""
    probabilities = compute_absorption_probabilities(
        count_transitions_until_close(
            build_deal_timelines(read_raw(spark, data_dir, "raw_deals"))
        )
    )
    return probabilities.toDF("deal_stage_id", "moves_out", "win_chance")
