"""A grammar of abusive clauses, implemented as a cascade of weighted finite-state transducers.

A clause is a sequence of symbols, one per word or punctuation mark. The insult and threat
transducers each nondeterministically select one word as the clause's *cue* and rewrite it to
``CUE``. Three context transducers, for targets, negation and reported speech, read that output and
weight the cue by its context. Their composition scores a clause by its best path (Mohri, "Weighted
automata algorithms", 2009).

Arcs carry feature names (``findings``) instead of numeric weights, so the same transducer can be
trained.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    SPEAKER = 3
    INTENT = 4
    TARGET = 5
    NEGATOR = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    END = 10
    CUE = 11


# English function words and punctuation that define clause structure. "ll" is the suffix of "I'll".
FUNCTION_WORDS = {
    Symbol.SPEAKER: "i we".split(),
    Symbol.INTENT: "going gonna ll shall wanna want will would".split(),
    Symbol.TARGET: "he her him his she them they u ya you your yours yourself yourselves".split(),
    Symbol.NEGATOR: "cannot hardly neither never no nobody nor not".split(),
    Symbol.REPORT: """
        according alleged called calling calls claimed claims quoted reported said says shouted
        term told word wrote yelled
    """.split(),
    Symbol.QUOTE: list('"“”„«»'),
    Symbol.PAUSE: list(",:()"),
    Symbol.END: [*".!?;¶", "although", "but", "however"],
}
# Seed lexicon that needs no labels, keyed by symbol and prior probability of an abusive clause.
KNOWN_CUES = {
    (
        Symbol.INSULT,
        0.8,
    ): """
        asshole bastard bitch cretin dickhead dumbass halfwit idiot idiots imbecile jackass moron
        morons scumbag
    """.split(),
    # These also have benign uses, so they need a target to count as abusive.
    (
        Symbol.INSULT,
        0.4,
    ): """
        clown coward creep disgusting dumb fool freak garbage jerk liar loser pathetic scum stupid
        trash ugly useless vermin worthless
    """.split(),
    (
        Symbol.VIOLENCE,
        0.6,
    ): "choke hurt kill murder punch shoot stab strangle torture".split(),
}
# Each feature's contribution to a cue's log-odds, before training on labeled data.
PRIOR_WEIGHTS = {
    "insult": 0.0,
    "threat": 0.0,
    "targeted": 1.5,
    "negated": -8.0,
    "reported": -8.0,
}
# No rule looks further than this many words, so longer runs of plain words are equivalent.
CONTEXT_WINDOW = 5


class Arc(NamedTuple):
    output: Symbol
    state: Hashable
    findings: tuple[str, ...] = ()


class Transducer(NamedTuple):
    """A transducer with lazily expanded states. Every arc reads and writes one symbol."""

    starts: tuple[Hashable, ...]
    arcs: Callable[[Hashable, Symbol], Iterable[Arc]]
    accepts: Callable[[Hashable], bool] = lambda state: True


class Match(NamedTuple):
    """A clause's best path: its log-odds, the position of its cue, and the features that fired."""

    log_odds: float
    cue: int
    findings: tuple[str, ...]


def union(*transducers: Transducer) -> Transducer:
    """Return a transducer that has the paths of all the given transducers."""

    def arcs(state: tuple, symbol: Symbol) -> Iterator[Arc]:
        branch, inner_state = state
        for arc in transducers[branch].arcs(inner_state, symbol):
            yield arc._replace(state=(branch, arc.state))

    starts = tuple(
        (i, start) for i, fst in enumerate(transducers) for start in fst.starts
    )
    return Transducer(
        starts, arcs, lambda state: transducers[state[0]].accepts(state[1])
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers: ``second`` reads the output of ``first``, and their weights add."""
    arc_cache = {}

    def arcs(state: tuple, symbol: Symbol) -> list[Arc]:
        if (outgoing := arc_cache.get((state, symbol))) is None:
            outgoing = arc_cache[state, symbol] = [
                Arc(
                    arc2.output, (arc1.state, arc2.state), arc1.findings + arc2.findings
                )
                for arc1 in first.arcs(state[0], symbol)
                for arc2 in second.arcs(state[1], arc1.output)
            ]
        return outgoing

    starts = tuple(
        (start1, start2) for start1 in first.starts for start2 in second.starts
    )
    return Transducer(
        starts, arcs, lambda s: first.accepts(s[0]) and second.accepts(s[1])
    )


def _insult_arcs(chosen: bool, symbol: Symbol) -> Iterator[Arc]:
    """Select any one insult as the cue. ``chosen`` is whether a cue has already been selected."""
    yield Arc(symbol, chosen)
    if symbol == Symbol.INSULT and not chosen:
        yield Arc(Symbol.CUE, True, ("insult",))


def _threat_arcs(state: tuple[Symbol | None, int], symbol: Symbol) -> Iterator[Arc]:
    """Match speaker, intent, violence and target ("I will hurt you") or an imperative ("kill him").

    The state is the next expected symbol and the number of words that may be skipped before it.
    """
    expected, skips_left = state
    if expected in (Symbol.SPEAKER, None):
        yield Arc(symbol, state)
    elif skips_left:
        yield Arc(symbol, (expected, skips_left - 1))
    if symbol == expected == Symbol.SPEAKER:
        yield Arc(symbol, (Symbol.INTENT, 3))
    elif symbol == expected == Symbol.INTENT:
        yield Arc(symbol, (Symbol.VIOLENCE, 3))
    elif symbol == expected == Symbol.VIOLENCE:
        yield Arc(Symbol.CUE, (Symbol.TARGET, 2), ("threat",))
    elif symbol == expected == Symbol.TARGET:
        yield Arc(symbol, (None, 0))


def _target_arcs(state: tuple[Symbol | None, int], symbol: Symbol) -> Iterator[Arc]:
    """Mark a cue as targeted if a target occurs shortly before or after it.

    The state is whichever of the two was seen last (None once they have been paired) and the
    number of words left in its window.
    """
    last_seen, window_left = state
    if last_seen is None:
        yield Arc(symbol, state)
    elif {last_seen, symbol} == {Symbol.TARGET, Symbol.CUE} and window_left:
        yield Arc(symbol, (None, 0), ("targeted",))
    elif symbol in (Symbol.TARGET, Symbol.CUE):
        yield Arc(symbol, (symbol, CONTEXT_WINDOW if symbol == Symbol.TARGET else 3))
    else:
        yield Arc(symbol, (last_seen, max(window_left - 1, 0)))


def _negation_arcs(scope: int, symbol: Symbol) -> Iterator[Arc]:
    """Mark a cue as negated if it falls within the scope of a negator.

    The scope covers the next few words, up to a pause. A second negator in scope cancels it.
    """
    if symbol == Symbol.NEGATOR:
        yield Arc(Symbol.WORD, 0 if scope else CONTEXT_WINDOW)
    elif symbol == Symbol.CUE and scope:
        yield Arc(symbol, 0, ("negated",))
    else:
        yield Arc(symbol, 0 if symbol == Symbol.PAUSE else max(scope - 1, 0))


def _reported_speech_arcs(state: str, symbol: Symbol) -> Iterator[Arc]:
    """Mark a cue as reported if it is quoted or follows a reporting verb not in first person."""
    if symbol == Symbol.CUE and state in ("quoted", "reported"):
        yield Arc(symbol, state, ("reported",))
    elif symbol == Symbol.QUOTE:
        yield Arc(Symbol.PAUSE, "own" if state == "quoted" else "quoted")
    elif state in ("quoted", "reported"):
        yield Arc(symbol, state)
    elif symbol == Symbol.REPORT and state == "own":
        yield Arc(Symbol.WORD, "reported")
    else:
        yield Arc(symbol, "after speaker" if symbol == Symbol.SPEAKER else "own")


INSULT = Transducer((False,), _insult_arcs, accepts=bool)
THREAT = Transducer(
    ((Symbol.SPEAKER, 0), (Symbol.VIOLENCE, 0)), _threat_arcs, lambda s: s[0] is None
)
CONTEXT_TRANSDUCERS = [
    Transducer(((Symbol.WORD, 0),), _target_arcs),
    Transducer((0,), _negation_arcs),
    Transducer(("own",), _reported_speech_arcs),
]
GRAMMAR = reduce(compose, CONTEXT_TRANSDUCERS, union(INSULT, THREAT))


def find_best_match(
    symbols: Sequence[Symbol],
    cue_weights: Sequence[float],
    weights: Mapping[str, float],
) -> Match | None:
    """Return the highest-scoring accepting path using the Viterbi algorithm, or None if none exists.

    A path's score is the sum of its feature weights plus the weight of its cue word.
    """
    paths = dict.fromkeys(GRAMMAR.starts, Match(0.0, -1, ()))
    for pos, symbol in enumerate(symbols):
        next_paths = {}
        for state, path in paths.items():
            for output, next_state, findings in GRAMMAR.arcs(state, symbol):
                candidate = path
                if findings:
                    log_odds = path.log_odds + sum(map(weights.get, findings))
                    cue = path.cue
                    if output == Symbol.CUE:
                        log_odds, cue = log_odds + cue_weights[pos], pos
                    candidate = Match(log_odds, cue, path.findings + findings)
                if next_state not in next_paths or candidate > next_paths[next_state]:
                    next_paths[next_state] = candidate
        paths = next_paths
    return max(
        (path for state, path in paths.items() if GRAMMAR.accepts(state)), default=None
    )
