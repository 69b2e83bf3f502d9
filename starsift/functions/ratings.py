"""Expressions for star ratings, complaint and praise predicates, and data quality grades."""

from starsift.settings import DEFAULT_RULES, CleaningRules

STARS = "int(floor(rating))"
IS_COMPLAINT = "(rating <= 2)"
IS_PRAISE = "(rating >= 4)"


def star_label(rating: str) -> str:
    """Render one star per whole point; return null if the rating is null or too large to render, such as infinity."""
    clamped_rating = f"if({rating} < 0, 0, {rating})"
    return f"if(try_cast({clamped_rating} * octet_length('⭐') AS INT) IS NULL, NULL, repeat('⭐', int({clamped_rating})))"


def quality_grade(error_rate: str, rules: CleaningRules = DEFAULT_RULES) -> str:
    """Map the percentage of dropped rows to a quality grade; return null if the rate is null (empty input)."""
    return f"""CASE
        WHEN {error_rate} < {rules.excellent_below} THEN 'EXCELLENT'
        WHEN {error_rate} < {rules.good_below} THEN 'GOOD'
        WHEN {error_rate} IS NOT NULL THEN 'NEEDS ATTENTION'
    END"""
