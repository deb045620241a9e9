"""SQL expressions for binomial probabilities, computed in log space to avoid underflow."""

import math

# Above this, three terms of Stirling's series are accurate to twelve decimals. It is also Spark's `factorial` limit.
_EXACT_FACTORIAL_LIMIT = 20


def _log_factorial_excess(n: str) -> str:
    """Build SQL for ln(n!) - n ln(n) + n, removing the two terms that would cause catastrophic cancellation."""
    series = f"ln(2 * pi() * {n}) / 2 + 1 / (12D * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    return f"IF({n} > {_EXACT_FACTORIAL_LIMIT}, {series}, ln(factorial(int({n})) / pow({n}, {n})) + {n})"


def binomial_log_pmf(k: str, n: str, p: str) -> str:
    """Build SQL for the natural log of the probability of `k` successes in `n` trials (Loader, 2000); 0 < `p` < 1."""
    failures = f"({n} - {k})"
    deviance = " + ".join(
        f"IF({count} > 0, {count} * log1p({sign}({k} - {n} * {p}) / ({n} * {outcome_prob})), 0)"
        for count, sign, outcome_prob in ((k, "", p), (failures, "-", f"(1 - {p})"))
    )
    return (
        f"({' - '.join(map(_log_factorial_excess, (n, k, failures)))} - ({deviance}))"
    )


def log_binomial_tail(k: str, n: str, p: str, min_enrichment: float) -> str:
    """Build SQL for the natural log of the probability of at least `k` successes in `n` trials.

    Requires `k` to be at least `min_enrichment` times the mean, with `min_enrichment` > 1. Each successive term then
    shrinks by at least that factor, so the series can be truncated after a few terms.
    """
    n_terms = math.ceil(53 / math.log2(min_enrichment))
    term_ratio = f"greatest({n} - {k} - more + 1, 0) / ({k} + more) * {p} / (1 - {p})"
    series = f"aggregate(sequence({n_terms}, 1), 1D, (later, more) -> 1 + later * {term_ratio})"
    return f"({binomial_log_pmf(k, n, p)} + ln({series}))"
