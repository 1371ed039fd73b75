"""The clause-scoring grammar: a composition of five small transducers over word classes.

The negation and reported speech transducers relabel hostile words in their scope. The insult and threat
transducers score the result, and the target transducer adds weight when hostility is directed at someone.
"""

from functools import reduce

from shelfrank.llm.transducers import Transducer

# Lowercase seed lexicon by word class, covering English, German, French and Spanish.
# Words are split on apostrophes, so "t" matches the ending of "isn't".
SEED_WORDS = {
    "insult": """
        idiot idiots moron morons imbecile cretin scum scumbag loser losers jerk asshole bastard bitch
        dumbass stupid pathetic worthless disgusting
        dummkopf trottel arschloch abschaum versager vollidiot
        crétin imbécile abruti connard salaud ordure
        idiota imbécil estúpido gilipollas escoria cabrón
    """,
    "slight": """
        trash garbage clown fool dumb ugly useless pig rat freak filth
        dumm blöd schwein hässlich stupide minable porc tonto basura payaso inútil cerdo
    """,
    "violence": """
        kill murder hurt stab shoot strangle punch torture lynch
        töten töte umbringen erschießen tuer frapper égorger matar mataré golpear
    """,
    "intent": "will ll gonna going shall should werde werden vais allons voy vamos",
    "target": "you your yourself yourselves du dich dir euch tu toi te vous tú eres usted ustedes",
    "negation": "not never no t hardly nicht kein keine nie niemals pas jamais nunca jamás",
    "speaker": "i we ich wir je nous yo nosotros",
    "report": """
        said says called wrote writes claimed claims quoted shouted testified
        sagte nannte schrieb dit écrit traité dijo llamó escribió
    """,
}
CLASSES = ["other", "pause", *SEED_WORDS]
HOSTILE = ("insult", "slight", "violence")

# Scope, in words, of a negation, a statement of intent and a target.
NEGATION_WINDOW = 3
INTENT_WINDOW = 3
TARGET_WINDOW = 4

_INSULT_WEIGHTS = {
    "insult": 1.0,
    "slight": 0.25,
    "negated insult": 0.25,
    "reported insult": 0.25,
}
_TARGETED_WEIGHTS = {"insult": 2.0, "slight": 1.75, "violence": 0.5, "threat": 2.75}


def _negation_transition(reach: int, symbol: str) -> tuple[int, str, float]:
    if symbol == "negation":
        return NEGATION_WINDOW, symbol, 0.0
    if reach and symbol in HOSTILE:
        return 0, f"negated {symbol}", 0.0
    return 0 if symbol == "pause" else max(reach - 1, 0), symbol, 0.0


def _reported_speech_transition(voice: str, symbol: str) -> tuple[str, str, float]:
    """Mark the rest of the clause as reported speech after a reporting verb, unless it is in the first person."""
    if voice == "reported" or symbol == "report" and voice != "speaker":
        return "reported", f"reported {symbol}" if symbol in HOSTILE else symbol, 0.0
    return "speaker" if symbol == "speaker" else "own", symbol, 0.0


def _insult_transition(state: None, symbol: str) -> tuple[None, str, float]:
    return state, symbol, _INSULT_WEIGHTS.get(symbol, 0.0)


def _threat_transition(reach: int, symbol: str) -> tuple[int, str, float]:
    if reach and symbol == "violence":
        return 0, "threat", 0.25
    return INTENT_WINDOW if symbol == "intent" else max(reach - 1, 0), symbol, 0.0


def _target_transition(
    state: tuple[str, int], symbol: str
) -> tuple[tuple[str, int], str, float]:
    """Pair a target with a nearby hostile word. The state is the last unpaired symbol and its remaining window."""
    pending, reach = state
    if "target" in (pending, symbol):
        hostile = symbol if pending == "target" else pending
        if hostile in _TARGETED_WEIGHTS:
            return ("", 0), f"aimed {hostile}", _TARGETED_WEIGHTS[hostile]
    if symbol == "target" or symbol in _TARGETED_WEIGHTS:
        return (symbol, TARGET_WINDOW), symbol, 0.0
    return (pending, reach - 1) if reach > 1 else ("", 0), symbol, 0.0


def build_clause_grammar() -> Transducer:
    cascade = [
        Transducer(_negation_transition, 0),
        Transducer(_reported_speech_transition, "own"),
        Transducer(_insult_transition, None),
        Transducer(_threat_transition, 0),
        Transducer(_target_transition, ("", 0)),
    ]
    return reduce(Transducer.then, cascade)
