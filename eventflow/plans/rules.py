"""Behaviour rules published over time, matched against consecutive user actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.sequence import SEQ_BUCKET_WIDTH, neighbour_frame, order_bucket, with_positions
from eventflow.sources.tables import read_table


def action_pairs(actions: DataFrame) -> DataFrame:
    """Each action with the previous action of the same user in arrival order."""
    numbered = with_positions(actions, ["user_id"], ["arrival_seq"], order_bucket("arrival_seq", SEQ_BUCKET_WIDTH))
    laid, w = neighbour_frame(numbered, ["user_id"], "pos", before=1)
    paired = laid.withColumn("prev_action", F.lag("action").over(w)).where("_own")
    return paired.where(F.col("pos") > 1).drop("_own", "_blk", "pos")


def rule_periods(rules: DataFrame) -> DataFrame:
    """Each rule with the time ``valid_to`` at which the next one replaces it (null: still in force).

    Of rules published at the same time the one with the largest ``rule_id`` counts. Rules are
    few, so their order is found in one task.
    """
    latest = rules.groupBy("valid_from").agg(F.max(F.struct("rule_id", "action1", "action2")).alias("_r"))
    return latest.select("valid_from", "_r.*", F.lead("valid_from").over(Window.orderBy("valid_from")).alias("valid_to"))


def behavior_rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = read_table(spark, base_dir, "user_actions").select("user_id", "action", "ts", "arrival_seq")
    rules = rule_periods(read_table(spark, base_dir, "action_rules"))
    in_force = (F.col("valid_from") <= F.col("ts")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    cond = (F.col("action1") == F.col("prev_action")) & (F.col("action2") == F.col("action")) & in_force
    return action_pairs(actions).join(rules, cond).select("user_id", "prev_action", "action", "ts", "arrival_seq", "rule_id")


_PAIRS_CTE = """
WITH p AS (SELECT user_id, action, ts, arrival_seq,
                  lag(action) OVER (PARTITION BY user_id ORDER BY arrival_seq) AS prev_action,
                  row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS k FROM user_actions)
"""

BEHAVIOR_RULE_MATCH_SQL = _PAIRS_CTE + """
, f AS (SELECT p.*, (SELECT {'r': r.rule_id, 'a1': r.action1, 'a2': r.action2} FROM action_rules r WHERE r.valid_from <= p.ts
                     ORDER BY r.valid_from DESC, r.rule_id DESC LIMIT 1) AS rule FROM p WHERE k > 1)
SELECT user_id, prev_action, action, ts, arrival_seq, rule.r AS rule_id FROM f
WHERE rule.a1 = prev_action AND rule.a2 = action
"""


def behavior_rule_match_all(spark: SparkSession, base_dir: str) -> DataFrame:
    actions = read_table(spark, base_dir, "user_actions").select("user_id", "action", "ts", "arrival_seq")
    pairs = action_pairs(actions)
    rules = read_table(spark, base_dir, "action_rules")
    cond = (
        (F.col("action1") == F.col("prev_action")) & (F.col("action2") == F.col("action"))
        & (F.col("valid_from") <= F.col("ts"))
    )
    return pairs.join(rules, cond).select("user_id", "prev_action", "action", "ts", "arrival_seq", "rule_id")


BEHAVIOR_RULE_MATCH_ALL_SQL = _PAIRS_CTE + """
SELECT p.user_id, p.prev_action, p.action, p.ts, p.arrival_seq, r.rule_id
FROM p JOIN action_rules r ON r.action1 = p.prev_action AND r.action2 = p.action AND r.valid_from <= p.ts
WHERE p.k > 1
"""
