"""A weighted grammar for detecting abusive clauses, composed of five transducers over word classes.

The first two select one insult or threat as the head of the clause; clauses without a head are rejected. The rest
adjust the head's weight based on its context. Weights are the log-odds that a clause is abusive: "you are an idiot"
scores 2, "idiot" 0, "he said you are an idiot" -2 and "you are not an idiot" -3.
"""

from collections.abc import Iterator
from functools import cache, reduce

from sitebeacon.llm.transducers import Transition, Transducer

_ALPHABET = range(13)
(
    OTHER,
    INSULT,
    STRESS,
    VIOLENCE,
    INTENT,
    TARGET,
    SELF,
    NEGATION,
    TURN,
    REPORT,
    QUOTE,
    *_HEADS,
) = _ALPHABET
INSULT_HEAD, THREAT_HEAD = _HEADS

CONTEXT_WINDOW = 4
"""Maximum distance, in words, at which a word can affect the head's weight."""

# Closed word classes, with one line each for English, German, French and Spanish. Insults are learned, not listed.
# Words are split on apostrophes, so "ll" matches "I'll" and "t" matches "don't".
WORD_CLASSES = {
    STRESS: """absolute complete such total utter
        absoluter totaler
        espèce sale
        maldito pedazo""",
    VIOLENCE: """beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture
        erschießen schlagen töten umbringen
        étrangler frapper tuer
        apuñalar golpear matar""",
    INTENT: """going gonna ll shall should want will
        werde werden
        allons vais
        vamos voy""",
    TARGET: """you your yourself yourselves
        bist dich dir euch
        toi tu vous
        eres tú usted ustedes""",
    SELF: """am m myself
        bin
        suis
        soy""",
    NEGATION: """hardly never no nobody not t
        kein keine nicht nie
        jamais pas
        jamás nunca""",
    TURN: """but just only
        aber nur sondern
        mais seulement
        pero sino solo""",
    REPORT: """alleged called claimed quoted reported said says shouted tweeted wrote
        nannte sagte schrieb
        dit écrit traité
        dijo escribió llamó""",
}

_STRESSED, _FURTHER_INSULT = 0.7, 1.0
_ANNOUNCED_VIOLENCE, _BARE_VIOLENCE = -3.0, -5.0
_TARGETED_WEIGHTS = {INSULT_HEAD: 2.0, THREAT_HEAD: 5.5}
_SELF_DIRECTED = -3.0
_NEGATED = -5.0
_REPORTED = -4.0


@cache
def abuse_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    alphabet_size = len(_ALPHABET)
    cascade = [
        Transducer.from_rule(alphabet_size, "open", _insult_transitions),
        Transducer.from_rule(
            alphabet_size,
            0,
            _threat_transitions,
            is_final=lambda state: state == "headed",
        ),
        Transducer.from_rule(alphabet_size, (None, 0), _target_transitions),
        Transducer.from_rule(alphabet_size, 0, _negation_transitions),
        Transducer.from_rule(
            alphabet_size, (False, False), _reported_speech_transitions
        ),
    ]
    return reduce(Transducer.compose, cascade)


def _insult_transitions(state: str, symbol: int) -> Iterator[Transition]:
    """Allow any insult to be the head, adding weight for an intensifier directly before it and for later insults."""
    if state == "headed":
        yield symbol, _FURTHER_INSULT * (symbol == INSULT), state
        return
    yield symbol, 0.0, "stressed" if symbol == STRESS else "open"
    if symbol == INSULT:
        yield INSULT_HEAD, _STRESSED * (state == "stressed"), "headed"


def _threat_transitions(intent_reach: int | str, symbol: int) -> Iterator[Transition]:
    """Allow a verb of violence to be the head instead, with a higher weight shortly after an intent word."""
    if intent_reach == "headed":
        if symbol not in _HEADS:
            yield symbol, 0.0, "headed"
    elif symbol in _HEADS:
        yield symbol, 0.0, "headed"
    else:
        yield symbol, 0.0, (
            CONTEXT_WINDOW if symbol == INTENT else max(intent_reach - 1, 0)
        )
        if symbol == VIOLENCE:
            yield THREAT_HEAD, (
                _ANNOUNCED_VIOLENCE if intent_reach else _BARE_VIOLENCE
            ), "headed"


def _target_transitions(
    state: tuple[int | None, int], symbol: int
) -> Iterator[Transition]:
    """Add weight for a target before or after an insult, or after a threat. Down-weight self-directed insults."""
    pending, reach = state
    if symbol == INSULT_HEAD and pending in (TARGET, SELF):
        yield symbol, (
            _TARGETED_WEIGHTS[symbol] if pending == TARGET else _SELF_DIRECTED
        ), (None, 0)
    elif symbol == TARGET and pending in _HEADS:
        yield symbol, _TARGETED_WEIGHTS[pending], (None, 0)
    elif symbol in (TARGET, SELF, *_HEADS):
        yield symbol, 0.0, (
            symbol,
            CONTEXT_WINDOW // 2 if symbol in _HEADS else CONTEXT_WINDOW,
        )
    else:
        yield symbol, 0.0, (pending, reach - 1) if reach > 1 else (None, 0)


def _negation_transitions(reach: int, symbol: int) -> Iterator[Transition]:
    """Down-weight a head that closely follows a negation, unless a second negation cancels the first.

    The scope of a negation ends at a `TURN` symbol: a comma, a colon, a dash, or a word such as "but" or "only".
    """
    if symbol in (NEGATION, TURN):
        yield symbol, 0.0, 0 if reach or symbol == TURN else CONTEXT_WINDOW
    else:
        yield symbol, _NEGATED * (reach > 0 and symbol in _HEADS), max(reach - 1, 0)


def _reported_speech_transitions(
    state: tuple[bool, bool], symbol: int
) -> Iterator[Transition]:
    """Down-weight a head inside quotation marks or after a reporting verb, as it is attributed to someone else."""
    quoted, reported = state
    weight = _REPORTED * ((quoted or reported) and symbol in _HEADS)
    yield symbol, weight, (quoted != (symbol == QUOTE), reported or symbol == REPORT)
