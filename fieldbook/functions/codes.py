"""Category codes used across the jobs, as ``when`` chains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch type codes grouped into the classes used by the steal model and the
# arsenal reports. Any other code, or a missing one, is 'Other'.
FAST_PITCHES = ("FF", "SI", "FC")
BREAKING_PITCHES = ("SL", "ST", "CU", "KC", "SV", "SC")
OFFSPEED_PITCHES = ("CH", "FS", "FO")
PITCH_CLASSES = ("Break", "Fast", "Off", "Other")

# Pitch descriptions that count as a swing, and plate-appearance results that
# count as a hit.
SWING_DESCRIPTIONS = ("swinging_strike", "swinging_strike_blocked", "foul", "foul_tip", "hit_into_play")
HIT_EVENTS = ("single", "double", "triple", "home_run")
CLOCK_VIOLATIONS = ("automatic_ball", "automatic_strike")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pitch_class(pitch_type: Column | str) -> Column:
    """Fast / Break / Off from the pitch type code; anything else is Other."""
    p = _c(pitch_type)
    return (
        F.when(p.isin(*FAST_PITCHES), "Fast")
        .when(p.isin(*BREAKING_PITCHES), "Break")
        .when(p.isin(*OFFSPEED_PITCHES), "Off")
        .otherwise("Other")
    )


def fourth_down_decision(play_type: Column | str) -> Column:
    """What a team did on fourth down.

    punt -> PUNT, field_goal -> FIELD GOAL, pass/run -> PLAY RAN,
    null/qb_kneel/no_play -> OTHER. Any other code maps to null on purpose,
    so unexpected codes show up as their own group instead of hiding in OTHER.
    """
    p = _c(play_type)
    return (
        F.when(p == "punt", "PUNT")
        .when(p == "field_goal", "FIELD GOAL")
        .when(p.isin("pass", "run"), "PLAY RAN")
        .when(p.isNull() | p.isin("qb_kneel", "no_play"), "OTHER")
    )


def attempt_result(converted: Column | str) -> Column:
    """'Converted' for 1, 'Turnover on Downs' for 0, null otherwise."""
    c = _c(converted)
    return F.when(c == 1, "Converted").when(c == 0, "Turnover on Downs")


def change_label(delta: Column | str, up: str = "improved", down: str = "declined", same: str = "unchanged") -> Column:
    """Sign of a change; zero and missing are both 'unchanged'."""
    d = _c(delta)
    return F.when(d > 0, up).when(d < 0, down).otherwise(same)


def joint_change_label(k_diff: Column | str, ba_diff: Column | str, margin: float = 0.010) -> Column:
    """Improved when strikeout rate rose and opponent average fell by more than
    the margin; Declined for the reverse; otherwise No Change."""
    k, ba = _c(k_diff), _c(ba_diff)
    return (
        F.when((k > 0) & (ba < -margin), "Improved")
        .when((k < 0) & (ba > margin), "Declined")
        .otherwise("No Change")
    )


def threshold_label(value: Column | str, threshold: float) -> Column:
    """1 when value >= threshold, 0 when below, null when null."""
    v = _c(value)
    return F.when(v >= threshold, 1).when(v < threshold, 0).cast("int")
