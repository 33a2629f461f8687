"""Stop words, whose frequency in a text distinguishes prose from lists, labels and spam."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliaries, by language.
_ENGLISH = """a an and are as at be been but by for from had has have he her his i if in is it its
    not of on or she that the their there they this to was we were which will with would you"""
_GERMAN = """als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat
    ich im in ist mit nach nicht sich sie sind und von war wie wird zu"""
_FRENCH = """à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas
    plus pour que qui se son sont sur un une vous"""
_SPANISH = """al como con de del el en es la las le lo los más no o para pero por que se su sus un
    una y"""

STOP_WORDS = frozenset(" ".join([_ENGLISH, _GERMAN, _FRENCH, _SPANISH]).split())
