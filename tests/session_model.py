"""A slow model of event-time sessions that keeps the readings themselves and works out everything else from them."""

from __future__ import annotations


def sessions(rows: list[tuple[int, int, int]], gap: int, delay: int) -> list[tuple]:
    """``(sensor, start, end, first arrival's time, sum, readings)`` from ``(sensor, time, level)`` rows in order of arrival."""
    latest, open_, closed = None, {}, []

    def span(group: list[tuple]) -> tuple[int, int]:
        times = [time for _, time, _ in group]
        return min(times), max(times) + gap

    for arrival, (sensor, time, level) in enumerate(rows):
        own = open_.setdefault(sensor, [])
        if latest is not None:
            closed += [(sensor, group) for group in own if latest - delay >= span(group)[1]]
            own[:] = [group for group in own if latest - delay < span(group)[1]]
        met = [group for group in own if span(group)[0] <= time + gap and time <= span(group)[1]]
        if met or latest is None or latest - delay < time + gap:
            own[:] = [group for group in own if group not in met] + [sorted(sum(met, [(arrival, time, level)]))]
        latest = time if latest is None else max(latest, time)
    closed += [(sensor, group) for sensor, own in open_.items() for group in own]
    return sorted((sensor, *span(group), group[0][1], sum(level for _, _, level in group), len(group)) for sensor, group in closed)
