"""English inflection rules on common words."""

from plotline.functions.lemma_rules import english_lemma

# Base form: inflected forms and the word itself.
WORDS = """
movie: movies movie; zombie: zombies; die: died dying; lie: lied lying; city: cities; carry: carried carrying
family: families; try: tries tried trying; during: during; nothing: nothing; morning: morning; hundred: hundred
series: series; species: species; wife: wives; stop: stopped stopping stops; make: making makes made; go: went
hope: hoped hoping; run: running runs ran; love: loved loving loves; decide: decided deciding; force: forced forces
manage: managed managing; change: changed changing changes; charge: charged; require: required requiring
combine: combined; explore: explored exploring; discover: discovered discovering; murder: murdered murders
rescue: rescued rescuing; argue: argued; continue: continued continuing; close: closed closing; raise: raised
promise: promised; release: released releasing; realize: realized; create: created creating; threaten: threatened
wait: waited waiting; visit: visited visiting; invite: invited; travel: traveled travelling; control: controlled
add: added adding; agree: agreed agreeing; need: needed needing need; box: boxes; church: churches; class: classes
house: houses; horse: horses; hero: heroes; virus: viruses; play: played playing plays; stay: staying
share: shared sharing; prepare: prepared; appear: appeared appearing; capture: captured; struggle: struggled struggling
battle: battles battling; handle: handled; escape: escaped escaping; help: helped helping; train: trained training
join: joined joining; smile: smiled smiling; fail: failed failing; look: looked looking; provoke: provoked
speak: speaking spoke; take: taking took; write: writing wrote; sing: singing; bring: bringing; judge: judged
plan: planned planning; begin: beginning began; destroy: destroyed; follow: followed following follows
wound: wounded; attack: attacked attacks; execute: executed; assume: assumed; live: lived living
"""


def test_common_words(spark):
    pairs = [entry.split(": ") for entry in WORDS.strip().replace("\n", "; ").split("; ")]
    rows = [(form, lemma) for lemma, forms in pairs for form in forms.split()]
    assert len(rows) > 140
    terms = spark.createDataFrame(rows, "term string, expected string")
    found = terms.withColumn("lemma", english_lemma(terms["term"])).where("lemma != expected").collect()
    assert [tuple(r) for r in found] == []
