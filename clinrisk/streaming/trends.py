"""Keyed state of the trend stream: each patient's predictions by day, and the alerts that new ones change."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

CHANGES = ("patient_id long, id long, at long, risk_probability double, previous_probability double, first_probability double, "
           "rising boolean")
_DAY = 86_400_000_000  # microseconds

#: (time in microseconds, id, probability)
Prediction = tuple[int, int, float]


class History:
    """One patient's predictions in time order, a day at a time from the state."""

    def __init__(self, days, predictions):
        self._days, self._predictions = days, predictions
        self.days: list[int] = list((days.get() or ([],))[0])
        self._read: dict[int, list[Prediction]] = {}
        self._changed: set[int] = set()

    def of(self, day: int) -> list[Prediction]:
        if day not in self._read:
            self._read[day] = list(zip(*(self._predictions.getValue((day,)) or ([], [], [])), strict=True)) if day in self.days else []
        return self._read[day]

    def add(self, new: Prediction) -> bool:
        """Whether the prediction is new; copies of one share its id and time."""
        day = new[0] // _DAY
        own = self.of(day)
        if any(known[:2] == new[:2] for known in own[bisect_left(own, new[:2]) :][:1]):
            return False
        insort(own, new, key=lambda known: known[:2])
        if len(own) == 1:
            insort(self.days, day)
        self._changed.add(day)
        return True

    def around(self, one: Prediction, n: int = 2) -> tuple[list[Prediction], list[Prediction]]:
        """Up to ``n`` predictions before and after ``one``, in time order."""
        day = one[0] // _DAY
        at, place = bisect_left(self.days, day), bisect_left(self.of(day), one[:2])
        before, after = self.of(day)[max(place - n, 0) : place], self.of(day)[place + 1 : place + 1 + n]
        earlier, later = at - 1, at + 1
        while len(before) < n and earlier >= 0:
            before = [*self.of(self.days[earlier])[len(before) - n :], *before]
            earlier -= 1
        while len(after) < n and later < len(self.days):
            after = [*after, *self.of(self.days[later])[: n - len(after)]]
            later += 1
        return before, after

    def save(self) -> None:
        if self._changed:
            self._days.update((self.days,))
        for day in self._changed:
            self._predictions.updateValue((day,), tuple(map(list, zip(*self._read[day], strict=True))))


class RisingRisk(StatefulProcessor):
    """Reports, per micro-batch, each prediction that now is or no longer is the third of a strict rise."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._days = handle.getValueState("days", "days array<long>")
        self._predictions = handle.getMapState("predictions", "day long", "times array<long>, ids array<long>, probabilities array<double>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        history = History(self._days, self._predictions)
        new = [one for row in rows if history.add(one := (row["at"], row["id"], row["risk_probability"]))]
        history.save()
        for one in sorted({one for own in new for one in (own, *history.around(own)[1])}):
            first, previous = ([None, None] + [p for _, _, p in history.around(one)[0]])[-2:]
            yield Row(patient_id=key[0], id=one[1], at=one[0], risk_probability=one[2], previous_probability=previous, first_probability=first,
                      rising=first is not None and one[2] > previous > first)

    def close(self) -> None:
        pass
