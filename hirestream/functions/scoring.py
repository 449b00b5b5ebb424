"""The application scoring rule and its deterministic pseudo-random inputs."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, pmod, when, xxhash64

# Scoring parameters: points per year of experience, a bonus for an age range, a noise term,
# and the bounds of the final score.
POINTS_PER_YEAR = 8
AGE_BONUS = 10
BONUS_AGES = (25, 35)
NOISE_LIMITS = (-5, 5)
SCORE_LIMITS = (30, 100)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Preserves nulls, which ``least`` alone would skip."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def earns_bonus(age: Column) -> Column:
    """Check whether ``age`` is within the bonus age range, inclusive."""
    return age.between(*BONUS_AGES)


def score(
    experience_years: Column, age: Column, noise: Column, bonus: int = AGE_BONUS
) -> Column:
    """Return the application score, or null if any input is null."""
    points = (
        experience_years.cast("long") * POINTS_PER_YEAR
        + earns_bonus(age).cast("int") * bonus
    )
    return clamp(points + noise, *SCORE_LIMITS).cast("int")


def deterministic_randint(key: Column | str, salt: str, low: int, high: int) -> Column:
    """Return a pseudo-random integer in ``[low, high]``, uniform over keys and independent for each salt.

    The value is derived from a hash of the key, so a retried task or a replayed message gets the same result.
    """
    return (pmod(xxhash64(lit(salt), key), lit(high - low + 1)) + low).cast("int")
