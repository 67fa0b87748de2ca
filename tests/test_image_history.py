"""Answers of earlier times against a plain search of the images that existed then."""

import random

from helpers import image_rows, plain_vote
from nearvote.plans import image_history

DAY = 24 * 60


def picture(rng, rows=20):
    return ["".join(rng.choice("01") for _ in range(20)) for _ in range(rows)]


def bits(lines):
    return [int(c) for c in "".join(lines)[:400]]


def test_each_query_sees_its_own_time(spark):
    rng = random.Random(5)
    # few names and times, so images replace each other, also at one time; some are small or can't be decoded
    training = [
        (i, f"{rng.randrange(3)}_{rng.randrange(12)}", rng.choice([0, 5, 5, 9, DAY, 2 * DAY + 5]), rng.choice([picture(rng), picture(rng), picture(rng, 9), None]))
        for i in range(90)
    ]
    asked = [(i, f"x_{i % 4}", t, picture(rng)) for i, t in enumerate([-1, 0, 4, 5, 9, 10, DAY, 9 * DAY])]
    asked += [(50, "small", 5, picture(rng, 3)), (51, "broken", 5, None)]

    def existing(at):
        latest = {}
        for i, stem, t, lines in sorted(training, key=lambda r: (r[2], r[0])):
            if lines and t <= at:
                latest[stem] = (stem, i, lines)
        return [(stem, i, bits(lines)) for stem, i, lines in latest.values() if len(lines) == 20]

    got = {r.image_id: r for r in image_history.answers_over_time(image_rows(spark, training), image_rows(spark, asked)).collect()}
    assert sorted(got) == list(range(8))
    for i, stem, t, lines in asked[:8]:
        then, now = plain_vote(bits(lines), existing(t)), plain_vote(bits(lines), existing(10**6))
        row = got[i]
        assert (row.query_id, row.samples, row.current_prediction) == (stem, len(existing(t)), now[2])
        assert (row.prediction, row.votes) == ((then[2], -then[0]) if then else (None, None))
        assert row.avg_similarity is None if then is None else abs(row.avg_similarity + then[1]) < 1e-9


def test_no_training_images(spark):
    asked = image_rows(spark, [(1, "x", 0, ["01" * 10] * 20)])
    [row] = image_history.answers_over_time(asked.limit(0), asked).collect()
    assert tuple(row) == (1, "x", 0, None, None, None, None)
