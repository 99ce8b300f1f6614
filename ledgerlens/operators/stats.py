"""Statistical tests and experiment design on long-format data.

Tests take a value column and a group column, and an optional ``by`` so one
job evaluates many segments at once. Each reduces the data to a handful of
sums per segment in a single aggregation; only the final tail probability
runs in Python, on those aggregated rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import normal_p_value, normal_quantile, t_p_value
from .aggregates import count_distinct_where
from .quantiles import cumulative_counts, join_on_keys

ALPHA = 0.05


def _grouped(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _moments(df: DataFrame, value: str, group: str, a: str, b: str, by: Sequence[str]) -> DataFrame:
    v = F.col(value).cast("double")
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    return _grouped(
        df.where(v.isNotNull()),
        by,
        [
            F.count(F.when(ga, v)).alias("n_a"),
            F.count(F.when(gb, v)).alias("n_b"),
            F.avg(F.when(ga, v)).alias("mean_a"),
            F.avg(F.when(gb, v)).alias("mean_b"),
            F.var_samp(F.when(ga, v)).alias("var_a"),
            F.var_samp(F.when(gb, v)).alias("var_b"),
        ],
    )


def ttest_welch(
    df: DataFrame, value: str, group: str, a: str, b: str, alternative: str = "two-sided", by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Unequal-variance t-test of ``a`` against ``b``: n, means, t, df, p_value, reject."""
    m = _moments(df, value, group, a, b, by)
    wa, wb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    se2 = wa + wb
    t = F.when(se2 > 0, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(se2 > 0, se2 * se2 / (wa * wa / (F.col("n_a") - 1) + wb * wb / (F.col("n_b") - 1)))
    out = m.withColumn("t_stat", t).withColumn("df", dof)
    out = out.withColumn("p_value", t_p_value(F.col("t_stat"), F.col("df"), alternative))
    return out.withColumn("reject", F.col("p_value") < alpha)


def ttest_student(
    df: DataFrame, value: str, group: str, a: str, b: str, alternative: str = "two-sided", by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Pooled-variance t-test with ``n_a + n_b - 2`` degrees of freedom.

    NULL statistic when a sample has fewer than 2 values or the pooled variance is 0.
    """
    m = _moments(df, value, group, a, b, by)
    na, nb = F.col("n_a"), F.col("n_b")
    dof = na + nb - 2
    pooled = ((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b")) / dof
    se = F.sqrt(pooled * (1.0 / na + 1.0 / nb))
    ok = (na >= 2) & (nb >= 2) & (pooled > 0)
    out = m.withColumn("t_stat", F.when(ok, (F.col("mean_a") - F.col("mean_b")) / se)).withColumn(
        "df", F.when(ok, dof.cast("double"))
    )
    out = out.withColumn("p_value", t_p_value(F.col("t_stat"), F.col("df"), alternative))
    return out.withColumn("reject", F.col("p_value") < alpha)


def mann_whitney_u(
    df: DataFrame, value: str, group: str, a: str, b: str, alternative: str = "greater", by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Rank-sum test of ``a`` against ``b`` with mid-ranks, tie correction and 0.5 continuity correction.

    ``U_a = sum over values of a_v * (b below v + b_v / 2)`` from exact
    distributed cumulative counts; variance
    ``n_a n_b / 12 * (N + 1 - sum(t^3 - t) / (N (N - 1)))``. Always the normal
    approximation.
    """
    by = list(by)
    src = df.where(F.col(group).isin(a, b))
    weights = {
        "ca": F.when(F.col(group) == F.lit(a), 1).otherwise(0).cast("long"),
        "cb": F.when(F.col(group) == F.lit(b), 1).otherwise(0).cast("long"),
    }
    cc = cumulative_counts(src, value, by, weights)
    t = (F.col("ca") + F.col("cb")).cast("double")
    agg = _grouped(
        cc,
        by,
        [
            F.max("ca_total").alias("n_a"),
            F.max("cb_total").alias("n_b"),
            F.sum(F.col("ca").cast("double") * (F.col("cb_below") + F.col("cb") / 2.0)).alias("u_stat"),
            F.sum(t * t * t - t).alias("tie_term"),
        ],
    )
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    var = na * nb / 12.0 * ((n + 1) - F.col("tie_term") / (n * (n - 1)))
    mu = na * nb / 2.0
    if alternative == "greater":
        z = (F.col("u_stat") - mu - 0.5) / F.sqrt(var)
    elif alternative == "less":
        z = (F.col("u_stat") - mu + 0.5) / F.sqrt(var)
    else:
        z = (F.abs(F.col("u_stat") - mu) - 0.5) / F.sqrt(var)
    out = agg.withColumn("z", F.when((F.col("n_a") > 0) & (F.col("n_b") > 0) & (var > 0), z))
    if alternative == "two-sided":
        p = F.when(F.col("z").isNotNull(), F.least(normal_p_value(F.col("z"), "greater") * 2.0, F.lit(1.0)))
    else:
        p = normal_p_value(F.col("z"), "greater")
    out = out.withColumn("p_value", p)
    out = out.withColumn("u_stat", F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), F.col("u_stat")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def ztest_from_counts(
    df: DataFrame,
    success_a: str,
    n_a: str,
    success_b: str,
    n_b: str,
    alternative: str = "two-sided",
    alpha: float = ALPHA,
    direction: str = "a_minus_b",
) -> DataFrame:
    """Pooled two-proportion z-test on count columns.

    ``direction='a_minus_b'`` tests ``p_a - p_b``; ``'b_minus_a'`` tests
    ``p_b - p_a``. NULL z when an arm is empty or the pooled rate is 0 or 1.
    """
    sa, sb = F.col(success_a).cast("double"), F.col(success_b).cast("double")
    na, nb = F.col(n_a).cast("double"), F.col(n_b).cast("double")
    pa, pb = F.try_divide(sa, na), F.try_divide(sb, nb)
    pooled = F.try_divide(sa + sb, na + nb)
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / na + 1.0 / nb))
    diff = (pa - pb) if direction == "a_minus_b" else (pb - pa)
    ok = (na > 0) & (nb > 0) & (pooled > 0) & (pooled < 1)
    out = df.withColumn("z", F.when(ok, diff / se))
    out = out.withColumn("p_value", normal_p_value(F.col("z"), alternative))
    return out.withColumn("reject", F.col("p_value") < alpha)


def ztest_proportions(
    df: DataFrame,
    flag: str,
    group: str,
    a: str,
    b: str,
    alternative: str = "two-sided",
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Pooled z-test of the share of rows with ``flag`` set, ``a`` against ``b``."""
    f = F.col(flag).cast("int")
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    agg = _grouped(
        df,
        by,
        [
            F.count_if(ga).alias("n_a"),
            F.count_if(gb).alias("n_b"),
            F.sum(F.when(ga, f).otherwise(0)).alias("success_a"),
            F.sum(F.when(gb, f).otherwise(0)).alias("success_b"),
        ],
    )
    agg = agg.withColumn("rate_a", F.try_divide(F.col("success_a").cast("double"), F.col("n_a"))).withColumn(
        "rate_b", F.try_divide(F.col("success_b").cast("double"), F.col("n_b"))
    )
    return ztest_from_counts(agg, "success_a", "n_a", "success_b", "n_b", alternative, alpha)


def cohen_h(p1: Column, p2: Column) -> Column:
    return 2 * F.asin(F.sqrt(p1)) - 2 * F.asin(F.sqrt(p2))


def sample_size_power(
    df: DataFrame, flag: Column, by: Sequence[str] = (), mde_rel: float = 0.03, alpha: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Size per arm for a relative lift of a rate, from Cohen's h (two-sided).

    The baseline rate ``p1`` is measured per segment; ``p2 = p1 * (1 + mde_rel)``;
    ``n = 2 * ((z_{1-alpha/2} + z_power) / h)^2``, unrounded, with its floor.
    """
    return sizes_for_rates(_grouped(df, by, [F.avg(flag.cast("double")).alias("p1")]), mde_rel, alpha, power)


def sizes_for_rates(rates: DataFrame, mde_rel: float = 0.03, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """The columns of ``sample_size_power`` for baseline rates ``p1`` that are already measured."""
    za, zb = normal_quantile(1 - alpha / 2), normal_quantile(power)
    rates = rates.withColumn("p2", F.col("p1") * (1 + mde_rel)).withColumn("h", cohen_h(F.col("p1"), F.col("p2")))
    n = F.when(F.col("h") != 0, 2 * F.pow(F.lit(za + zb) / F.col("h"), 2))
    return rates.withColumn("n_per_arm", n).withColumn("n_per_arm_int", F.floor("n_per_arm").cast("long"))


def sample_size_absolute(p1: float, p2: float, z_alpha: float = 1.96, z_power: float = 0.84) -> tuple[int, int]:
    """Users per arm for an absolute change p1 -> p2.

    Returns (the variant with ``sqrt(p1 q1)`` in the first term and a factor 2,
    the textbook pooled formula). Both are ceilings.
    """
    q1, q2 = 1 - p1, 1 - p2
    variant = math.ceil(2 * (z_alpha * math.sqrt(p1 * q1) + z_power * math.sqrt(p1 * q1 + p2 * q2)) ** 2 / (p1 - p2) ** 2)
    pbar = (p1 + p2) / 2
    textbook = math.ceil(
        (z_alpha * math.sqrt(2 * pbar * (1 - pbar)) + z_power * math.sqrt(p1 * q1 + p2 * q2)) ** 2 / (p1 - p2) ** 2
    )
    return variant, textbook


def size_over_baseline(p1: Column, lift: float, z_alpha: float = 1.96, z_power: float = 0.84) -> Column:
    """Users per arm to detect ``p1 + lift``, the first figure of ``sample_size_absolute`` for a measured rate.

    NULL without a baseline, or where the rate to detect would pass 1.
    """
    p2 = p1 + F.lit(lift)
    before, after = p1 * (1 - p1), p2 * (1 - p2)
    spread = z_alpha * F.sqrt(before) + z_power * F.sqrt(before + after)
    return F.when(p2 <= 1, F.ceil(2 * F.pow(spread, 2) / F.pow(p2 - p1, 2)).cast("long"))


def experiment_duration(
    df: DataFrame, user: str, date: str, sizes: DataFrame, by: Sequence[str] = (), arms: int = 2
) -> DataFrame:
    """Days to collect ``arms * n_per_arm`` users at the mean number of distinct users per day, per segment.

    ``sizes`` holds ``n_per_arm`` for each segment, or in one row without ``by``. A
    segment's mean covers the days on which it has rows.
    """
    daily = df.groupBy(*by, date).agg(F.count_distinct(user).alias("__u"))
    mean = _grouped(daily, by, [F.avg("__u").alias("daily_users_mean")])
    out = join_on_keys(mean, sizes.select(*by, "n_per_arm"), by, how="left")
    return out.withColumn("days_needed", F.ceil(arms * F.col("n_per_arm") / F.col("daily_users_mean")).cast("long"))


def ab_group_balance(df: DataFrame, user: str, group: str, a: str = "A", b: str = "B", by: Sequence[str] = ()) -> DataFrame:
    """Distinct users per arm and their difference as a percent of arm ``a``."""
    arms = {"users_a": F.col(group) == F.lit(a), "users_b": F.col(group) == F.lit(b)}
    out = count_distinct_where(df, by, user, arms)
    return out.withColumn("diff_pct", F.try_divide(F.abs(F.col("users_a") - F.col("users_b")) * 100.0, F.col("users_a")))


def ab_covariate_balance(df: DataFrame, user: str, group: str, dims: Sequence[str]) -> DataFrame:
    """Distinct users and their share of the arm, per dimension value and arm."""
    long = df.select(
        user, group, F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]))
    )
    users = long.groupBy("dimension", "value", group).agg(F.count_distinct(user).alias("users"))
    arm = df.groupBy(group).agg(F.count_distinct(user).alias("__arm_users"))
    out = users.join(arm, on=group, how="left")
    return out.withColumn("share", F.col("users") / F.col("__arm_users")).drop("__arm_users")


def conflicting_users(df: DataFrame, user: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Users whose rows carry more than one distinct arm: groups (distinct arms) and listings (rows)."""
    return (
        df.groupBy(*by, user)
        .agg(F.count_distinct(group).alias("groups"), F.count(F.lit(1)).alias("listings"))
        .where(F.col("groups") > 1)
    )


def ab_exclusive_users(df: DataFrame, user: str, group: str) -> DataFrame:
    """Rows of users seen in exactly one arm (users in several arms are removed entirely)."""
    bad = conflicting_users(df, user, group).select(user)
    return df.join(bad, on=user, how="left_anti")


def events_within_horizon(
    events: DataFrame, user: str, ts: str, event_col: str, anchor_event: str, days: int = 6, anchor: str = "reg_dt"
) -> DataFrame:
    """Events up to ``days`` whole days after each user's first anchor event.

    Users without the anchor event drop out; earlier events stay (their day
    count is negative). The anchor comes from an aggregate joined back, not a
    window, so a very active user does not pin one task.
    """
    first = events.where(F.col(event_col) == F.lit(anchor_event)).groupBy(user).agg(F.min(ts).alias(anchor))
    joined = events.join(first, on=user, how="inner")
    micros = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(anchor))
    joined = joined.withColumn("days_since_reg", F.floor(micros / F.lit(86_400_000_000)).cast("long"))
    return joined.where(F.col("days_since_reg") <= days)


def ab_conversion(df: DataFrame, user: str, group: str, event_col: str, steps: Sequence[str]) -> DataFrame:
    """Distinct users per arm and step, and their share of the arm's visitors; steps without users show 0."""
    visitors = df.groupBy(group).agg(F.count_distinct(user).alias("__visitors"))
    per_step = df.where(F.col(event_col).isin(list(steps))).groupBy(group, F.col(event_col).alias("step")).agg(
        F.count_distinct(user).alias("users")
    )
    step_list = F.array(*[F.lit(s) for s in steps])
    grid = visitors.select(group, "__visitors", F.explode(step_list).alias("step"))
    out = grid.join(per_step, on=[group, "step"], how="left").fillna(0, subset=["users"])
    return out.withColumn("share_of_visitors", F.col("users") / F.col("__visitors")).drop("__visitors")


def ab_rate_lift(df: DataFrame, flag: str, group: str, a: str = "A", b: str = "B") -> DataFrame:
    """Success rate per arm and the difference b - a."""
    f = F.col(flag).cast("double")
    out = df.agg(
        F.avg(F.when(F.col(group) == F.lit(a), f)).alias("rate_a"),
        F.avg(F.when(F.col(group) == F.lit(b), f)).alias("rate_b"),
    )
    return out.withColumn("lift", F.col("rate_b") - F.col("rate_a"))


def sample_size_check(
    df: DataFrame, user: str, p1: float, p2: float, by: Sequence[str] = (), z_alpha: float = 1.96, z_power: float = 0.84
) -> DataFrame:
    """Users needed per arm for an absolute change ``p1 -> p2`` against the distinct users present.

    ``required_per_arm`` uses ``2 * (z_a sqrt(p1 q1) + z_b sqrt(p1 q1 + p2 q2))^2 / (p1 - p2)^2``;
    ``textbook_per_arm`` the pooled-variance formula; both rounded up.
    """
    variant, textbook = sample_size_absolute(p1, p2, z_alpha, z_power)
    users = _grouped(df, by, [F.count_distinct(user).alias("actual_users")])
    return users.select(
        *by,
        F.lit(variant).cast("long").alias("required_per_arm"),
        F.lit(textbook).cast("long").alias("textbook_per_arm"),
        "actual_users",
        (F.col("actual_users") >= F.lit(variant)).alias("enough"),
    )


def ab_remove_competing(
    participants: DataFrame, user: str, test: str, group: str, target: str, treated: str = "B", control: str = "A"
) -> DataFrame:
    """Participants of ``target`` without users treated in another test or listed in both arms.

    Detection runs over the whole table (every test), one aggregate per user;
    users only in the control arm of another test stay.
    """
    bad = ab_user_tests(participants, user, test, group, target, treated, control).where("both_arms OR treated_elsewhere")
    return participants.where(F.col(test) == F.lit(target)).join(bad.select(user), on=user, how="left_anti")


def ab_user_tests(
    participants: DataFrame, user: str, test: str, group: str, target: str, treated: str = "B", control: str = "A"
) -> DataFrame:
    """One row per user of any test, with what stands against a clean reading of ``target``.

    ``in_target``; ``both_arms`` of the target; ``treated_elsewhere``, treated in the
    target and in another test; ``in_other_test``.
    """
    own, arm = F.col(test) == F.lit(target), F.col(group)
    listed = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    in_treated = listed(own & (arm == F.lit(treated)))
    return participants.groupBy(user).agg(
        listed(own).alias("in_target"),
        (in_treated & listed(own & (arm == F.lit(control)))).alias("both_arms"),
        (in_treated & listed(~own & (arm == F.lit(treated)))).alias("treated_elsewhere"),
        listed(~own).alias("in_other_test"),
    )
