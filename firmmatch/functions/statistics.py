"""Confidence bounds for proportions."""


def wilson_lower_bound(successes: str, trials: str, z: float = 1.96) -> str:
    """Return the Wilson score lower bound: null for zero trials, 0 for zero successes."""
    std_dev = f"sqrt({successes} * (1 - {successes} / {trials}) + {z * z / 4}D)"
    return f"""CASE WHEN {trials} = 0 THEN NULL
                    WHEN {successes} = 0 THEN 0D
                    ELSE ({successes} + {z * z / 2}D - {z}D * {std_dev}) / ({trials} + {z * z}D)
               END"""
