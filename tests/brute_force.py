"""Brute-force reference implementations of the statistics, written from their definitions."""

import numpy as np


def hazard_steps(times, events, weights=None):
    """Return the distinct event times and the hazard (events / number at risk) at each."""
    times, events = np.asarray(times), np.asarray(events, dtype=bool)
    weights = (
        np.ones(len(times)) if weights is None else np.asarray(weights, dtype=float)
    )
    event_times = np.unique(times[events & (weights > 0)])
    hazards = [
        weights[events & (times == t)].sum() / weights[times >= t].sum()
        for t in event_times
    ]
    return event_times, np.array(hazards)


def kaplan_meier(times, events, eval_times, weights=None):
    """Return the Kaplan-Meier survival estimate at each of ``eval_times``."""
    event_times, hazards = hazard_steps(times, events, weights)
    return np.prod(
        1 - hazards * (event_times <= np.asarray(eval_times)[:, None]), axis=1
    )


def uncensored(times, events, eval_times):
    """Return the probability of remaining uncensored at each of ``eval_times``."""
    times, events = np.asarray(times), np.asarray(events, dtype=bool)
    censoring_times = np.unique(times[~events])
    n_censored = np.array([np.sum(~events & (times == t)) for t in censoring_times])
    n_remaining = np.array([np.sum(times > t) for t in censoring_times])
    return np.prod(
        1
        - n_censored
        / (n_censored + n_remaining)
        * (censoring_times <= np.asarray(eval_times)[:, None]),
        axis=1,
    )


def pair_counts(times, events, risks):
    """Count the comparable, concordant, discordant and tied pairs."""
    times = np.asarray(times)
    events = np.asarray(events, dtype=bool)
    risks = np.asarray(risks)
    survives_longer = (times > times[:, None]) | ((times == times[:, None]) & ~events)
    risk_diffs = (risks[:, None] - risks)[survives_longer & events[:, None]]
    risk_diffs = risk_diffs[~np.isnan(risk_diffs)]
    masks = risk_diffs > 1e-8, risk_diffs < -1e-8, abs(risk_diffs) <= 1e-8
    return len(risk_diffs), *(int(mask.sum()) for mask in masks)


def c_index(times, events, risks):
    """Return Harrell's concordance index, or None if there are no comparable pairs."""
    comparable, concordant, _, tied = pair_counts(times, events, risks)
    return (concordant + tied / 2) / comparable if comparable else None


def logrank(times, events, membership, weights=None):
    """Return observed minus expected events per ``membership`` column, and the variance terms.

    The terms are each event time's at-risk proportions and its factor d (n - d) / (n - 1).
    """
    times = np.asarray(times)
    events = np.asarray(events, dtype=bool)
    weights = (
        np.ones(len(times)) if weights is None else np.asarray(weights, dtype=float)
    )
    event_times = np.unique(times[events])[:, None]
    at_risk = (times >= event_times) * weights
    observed = ((times == event_times) & events) * weights
    n, d = at_risk.sum(axis=1), observed.sum(axis=1)
    proportions = at_risk @ membership / n[:, None]
    factors = np.where(n > 1, d * (n - d) / np.maximum(n - 1, 1), 0)
    return (weights * events) @ membership - d @ proportions, proportions, factors


def split_scores(times, events, left_mask, weights=None, min_leaf_rows=3):
    """Return the log-rank score of each column of ``left_mask``, or -inf for an invalid split."""
    excess_events, proportions, factors = logrank(times, events, left_mask, weights)
    variance = factors @ (proportions * (1 - proportions))
    smaller_child_size = np.minimum(left_mask.sum(axis=0), (~left_mask).sum(axis=0))
    is_valid = (smaller_child_size >= min_leaf_rows) & (variance > 0)
    return np.where(
        is_valid, abs(excess_events) / np.sqrt(np.where(is_valid, variance, 1)), -np.inf
    )


def brier(train, test, eval_times, survival):
    """Return the Brier score at ``eval_times`` of a prediction matrix for the ``test`` subjects."""
    times = test.time_us.to_numpy()[:, None]
    events = test.event.to_numpy()[:, None]

    def compute_ipcw(time_points):
        p_uncensored = uncensored(train.time_us, train.event, time_points)
        return np.divide(
            1, p_uncensored, out=np.zeros(len(p_uncensored)), where=p_uncensored > 0
        )

    event_loss = (
        (events & (times <= eval_times))
        * survival**2
        * compute_ipcw(test.time_us)[:, None]
    )
    return (
        event_loss
        + (times > eval_times) * (1 - survival) ** 2 * compute_ipcw(eval_times)
    ).mean(axis=0)
