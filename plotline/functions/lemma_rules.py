"""English inflection rules for lemmatizing tokens without a lemma table.

The rules undo regular English inflection only: noun plurals, third-person
``-s``, past ``-ed`` and ``-ing``, with doubled final consonants undone and a
silent ``e`` restored where English spelling needs one.  Irregular forms, and
words that merely end like an inflected form, are looked up first.  There is no
part-of-speech tagging, so the rules are approximate.

The rules are a single column expression, evaluated in the JVM per distinct
term, never per token occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common irregular English forms and their base forms.
IRREGULAR_FORMS = {
    "went": "go", "gone": "go", "goes": "go", "going": "go",
    "was": "be", "were": "be", "been": "be", "being": "be", "is": "be", "are": "be",
    "has": "have", "had": "have", "having": "have",
    "does": "do", "did": "do", "done": "do", "doing": "do",
    "made": "make", "said": "say", "took": "take", "taken": "take",
    "came": "come", "comes": "come", "coming": "come",
    "knew": "know", "known": "know", "thought": "think", "found": "find",
    "gave": "give", "given": "give", "told": "tell", "became": "become",
    "left": "leave", "felt": "feel", "brought": "bring", "began": "begin",
    "begun": "begin", "kept": "keep", "held": "hold", "wrote": "write",
    "written": "write", "stood": "stand", "heard": "hear", "meant": "mean",
    "met": "meet", "paid": "pay", "sent": "send", "built": "build",
    "fell": "fall", "fallen": "fall", "fought": "fight", "caught": "catch",
    "taught": "teach", "sought": "seek", "bought": "buy", "lost": "lose",
    "spoke": "speak", "spoken": "speak", "rose": "rise", "risen": "rise",
    "drove": "drive", "driven": "drive", "rode": "ride", "ridden": "ride",
    "chose": "choose", "chosen": "choose", "froze": "freeze", "frozen": "freeze",
    "stole": "steal", "stolen": "steal", "woke": "wake", "woken": "wake",
    "broke": "break", "broken": "break", "flew": "fly", "flown": "fly",
    "grew": "grow", "grown": "grow", "threw": "throw", "thrown": "throw",
    "drew": "draw", "drawn": "draw", "swore": "swear", "sworn": "swear",
    "tore": "tear", "torn": "tear", "wore": "wear", "worn": "wear",
    "hid": "hide", "hidden": "hide", "bit": "bite", "bitten": "bite",
    "ran": "run", "sang": "sing", "sung": "sing", "sank": "sink", "sunk": "sink",
    "swam": "swim", "swum": "swim", "won": "win", "sold": "sell",
    "slept": "sleep", "swept": "sweep", "wept": "weep", "dealt": "deal",
    "dreamt": "dream", "learnt": "learn", "burnt": "burn", "spent": "spend",
    "lent": "lend", "bent": "bend", "fled": "flee", "led": "lead", "fed": "feed",
    "bled": "bleed", "bred": "breed", "slid": "slide", "struck": "strike",
    "stuck": "stick", "hung": "hang", "shot": "shoot", "understood": "understand",
    "forgot": "forget", "forgotten": "forget", "forgave": "forgive",
    "forgiven": "forgive", "lay": "lie", "lain": "lie", "saw": "see", "seen": "see",
    "ate": "eat", "eaten": "eat", "got": "get", "gotten": "get",
    "men": "man", "women": "woman", "children": "child", "people": "person",
    "feet": "foot", "teeth": "tooth", "mice": "mouse", "geese": "goose",
    "lives": "life", "wives": "wife", "knives": "knife", "wolves": "wolf",
    "thieves": "thief", "leaves": "leaf", "selves": "self", "halves": "half",
    "elves": "elf", "dwarves": "dwarf", "heroes": "hero", "potatoes": "potato",
    "better": "good", "best": "good", "worse": "bad", "worst": "bad",
}

# Words in -ie, whose inflected forms look like those of words in -y.
WORDS_IN_IE = """
auntie birdie brownie calorie collie cookie die eerie foodie genie groupie hippie hoodie indie junkie lie movie
newbie pie pixie prairie rookie selfie smoothie sortie tie untie vie zombie
""".split()

# Base forms that end like an inflected form.
BASE_FORMS = """
across afterwards alas alias always anything atlas besides bias bring canvas ceiling chaos christmas cling ding during
evening everything fling gas hatred hundred indeed kindred king lens mars means morning naked news nothing perhaps ping
ring sacred series shed sibling sing sled sling something sometimes species spring sting string swing thing towards
unless upwards wedding whereas wicked wing wring yes
""".split()

# Verbs whose stem is cut wrongly by the rules below, with the letters that -ed and -ing follow.
SPECIAL_STEMS = {
    "add": "add", "agre": "agree", "cancell": "cancel", "compell": "compel", "controll": "control", "decre": "decree",
    "disagre": "disagree", "expell": "expel", "fre": "free", "guarante": "guarantee", "labell": "label",
    "patroll": "patrol", "panick": "panic", "propell": "propel", "quizz": "quiz", "rebell": "rebel",
    "travell": "travel",
}

_VOWEL = "aeiou"
_CONSONANT = "bcdfghjklmnpqrstvwxz"

# Ends of stems that lost a silent e: s, z, v, c and u at the end, or a consonant after one vowel
# as in manag(e), decid(e), requir(e), combin(e), explor(e).
_LOST_E = (
    "((?<!focu|bu|canva|bia|ga|s)s|(?<![tz])z|v|c|u|dg|rg|[^aeiou]ag|[^aeiou]id|guid|[^a]ir|[^eo]ar|[^o]ur|[^aeou]in|[^aeo]il"
    "|[^aou]ul|[^eo]ap|[^eo]ak|[^o]ok|[^aeo]at|reat|[^aeo]ut|um|yp|(chang|rrang|veng|lung|lleng)"
    "|(plor|gnor|stor|ador|scor)|(invit|excit|unit|ignit|recit|complet|compet|delet)|(promot|devot|quot|vot)"
    "|[bcdfgkptz]l|wast|tast|bath|breath|cloth|welcom)$"
)


def _known_forms() -> dict[str, str]:
    forms = {word: word for word in BASE_FORMS}
    for word in WORDS_IN_IE:
        forms |= {f"{word}s": word, f"{word}d": word, f"{word[:-2]}ying": word}
    for stem, word in SPECIAL_STEMS.items():
        forms |= {f"{stem}ed": word, f"{stem}ing": word, f"{word}ing": word}
    return forms | IRREGULAR_FORMS


def _undo_suffix(term: Column, suffix: str) -> Column:
    """Lemma for a term ending in ``-ed`` or ``-ing``.

    A doubled final consonant is undone (``stopped`` to ``stop``), and a silent ``e``
    is restored after endings that need one or after a one-syllable
    consonant-vowel-consonant stem (``hoped``).
    """
    stem = F.regexp_replace(term, f"{suffix}$", "")
    doubled = stem.rlike(f"([{_CONSONANT}])\\1$")
    single = F.when(stem.rlike("(ll|ss|ff|zz)$"), stem).otherwise(F.regexp_replace(stem, ".$", ""))
    one_syllable_cvc = stem.rlike(f"^[{_CONSONANT}]*[{_VOWEL}][bcdfgklmnprstz]$")
    return F.when(doubled, single).when(stem.rlike(_LOST_E) | one_syllable_cvc, F.concat(stem, F.lit("e"))).otherwise(stem)


def english_lemma(term: Column) -> Column:
    """The base form of a lower-case English token by inflection rules."""
    known = F.create_map(*[F.lit(x) for pair in _known_forms().items() for x in pair])
    rules = (
        F.when(term.rlike("^.{2,}ies$"), F.regexp_replace(term, "ies$", "y"))
        .when(term.rlike("^.{2,}ied$"), F.regexp_replace(term, "ied$", "y"))
        .when(term.rlike("(sses|shes|[^a]ches|[^ad]aches|xes|zzes|viruses|bonuses|campuses|circuses|buses)$"), F.regexp_replace(term, "es$", ""))
        .when(term.rlike("(ss|us|is|ous|ics)$"), term)
        .when(term.rlike("^.{3,}s$"), F.regexp_replace(term, "s$", ""))
        .when(term.rlike("^.{1,}eed$"), term)
        .when(term.rlike(f"[{_VOWEL}y].*ed$") & (F.length(term) >= 4), _undo_suffix(term, "ed"))
        .when(term.rlike(f"[{_VOWEL}y].*ing$") & (F.length(term) >= 5), _undo_suffix(term, "ing"))
        .otherwise(term)
    )
    return F.coalesce(F.element_at(known, term), rules)
