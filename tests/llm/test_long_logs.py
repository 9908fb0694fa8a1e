"""Personal data in long logs, where one text holds thousands of spans."""

from __future__ import annotations

import random
import time

from shelfwise.llm.personal_data import SpanModel, Taken, candidates, examples, pattern_spans


class Sure:
    """Takes every candidate for personal data."""

    def probability(self, rows):
        return rows[:, 0] * 0 + 1.0


def log_of(lines: int) -> str:
    """An invented server log."""
    return "\n".join(f"10.{i % 250}.7.{i % 199} GET /{i} 4{i % 10} tel 212-555-{i % 10000:04}" for i in range(lines))


def test_overlaps_are_found_like_one_by_one():
    draw = random.Random(2)
    spans = [("ip", a, a + draw.randint(1, 30)) for a in draw.choices(range(900), k=60)]
    taken = Taken(spans)
    for _ in range(2000):
        start = draw.randrange(950)
        one = ("phone", start, start + draw.randint(1, 20))
        assert taken.meets(one) == any(a < one[2] and one[1] < b for _, a, b in spans)


def test_added_spans_do_not_overlap():
    text, model = log_of(300), SpanModel(Sure(), {"phone": 0.5, "card": 0.5})
    found = pattern_spans(text)
    more = sorted((a, b) for _, a, b in model.more_spans(text, found))
    assert len(more) >= 300 and all(end <= start for (_, end), (start, _) in zip(more, more[1:]))
    assert not any(Taken(found).meets(("phone", *span)) for span in more)


def test_time_grows_with_the_length_of_a_text():
    def seconds(lines: int) -> float:
        text, model = log_of(lines), SpanModel(Sure(), {"phone": 0.5})
        start = time.process_time()
        model.more_spans(text, pattern_spans(text))
        examples(text)
        return time.process_time() - start

    assert len(candidates(log_of(8000))) > 8000
    assert seconds(8000) < 8 * min(seconds(2000) for _ in range(2))
