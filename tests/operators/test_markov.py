import numpy as np
import pytest

from martwright.operators import markov
from martwright.operators.markov import compute_absorption_probabilities
from tests.support.rows import collect_by_key, make_df

SCHEMA = "state string, next_state string, moves bigint, goals bigint"
SLOW_ABSORBING_CHAIN = [
    ("a", "b", 10**6, 0),
    ("b", "a", 10**6 - 1, 0),
    ("b", None, 1, 1),
]


@pytest.mark.parametrize("block_states", [100, 1], ids=["one_block", "state_by_state"])
def test_probabilities_account_for_cycles_and_are_zero_when_goal_is_unreachable(
    spark, block_states
):
    transitions = [
        ("talk", "offer", 1, 0),
        ("talk", None, 8, 0),
        ("talk", "circle", 1, 0),
        ("offer", "talk", 1, 0),
        ("offer", None, 9, 5),
        ("circle", "back", 3, 0),
        ("back", "circle", 3, 0),
        ("parked", None, 0, 0),
    ]
    probabilities = compute_absorption_probabilities(
        make_df(spark, transitions, SCHEMA), block_states
    )
    # talk = offer / 10 and offer = 1/2 + talk / 10
    expected = {"talk": 5 / 99, "offer": 50 / 99, "circle": 0, "back": 0, "parked": 0}
    assert collect_by_key(probabilities, "state", "chance") == pytest.approx(
        expected, abs=1e-12
    )
    assert collect_by_key(probabilities, "state", "moves_out") == {
        "talk": 10,
        "offer": 10,
        "circle": 3,
        "back": 3,
        "parked": 0,
    }


def test_large_chain_with_slowly_absorbing_cycle_is_solved_exactly(spark):
    rng, num_states = np.random.default_rng(1), 1_200
    targets = (
        np.arange(num_states)[:, None] + rng.integers(-5, 6, (num_states, 2))
    ) % num_states
    goals = rng.integers(2, size=num_states)
    transitions = [
        (str(state), str(target), 1, 0)
        for state in range(num_states)
        for target in targets[state]
    ]
    transitions += [
        (str(state), None, 1, int(goal)) for state, goal in enumerate(goals)
    ]
    transition_matrix = np.zeros((num_states, num_states))
    np.add.at(transition_matrix, (np.arange(num_states)[:, None], targets), 1 / 3)
    expected = dict(
        zip(
            map(str, range(num_states)),
            np.linalg.solve(np.eye(num_states) - transition_matrix, goals / 3),
        )
    )

    probabilities = collect_by_key(
        compute_absorption_probabilities(
            make_df(spark, transitions + SLOW_ABSORBING_CHAIN, SCHEMA)
        ),
        "state",
        "chance",
    )
    assert probabilities == pytest.approx(expected | {"a": 1, "b": 1}, abs=1e-12)


def test_raises_when_max_passes_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(markov, "MAX_PASSES", 0)
    with pytest.raises(RuntimeError, match="2 states"):
        compute_absorption_probabilities(make_df(spark, SLOW_ABSORBING_CHAIN, SCHEMA))
