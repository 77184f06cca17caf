"""Regular expressions shared by the tokenizers, written for Java's regex engine.

The word pattern uses possessive quantifiers (``*+``, ``++``).  They match the
same words as the plain greedy form, but never backtrack, so a pathological
token such as a very long run of alternating letters and digits cannot blow
the regex stack of an executor.
"""

# A word: letters (with combining marks) possibly joined by inner apostrophes,
# right single quotes or periods; or digits possibly joined by inner periods or
# commas; or a run of underscores.  Adjacent pieces glue into one word, so
# "_never_" and "abc_123" are single words while "well-worn" is two.
WORD = r"(?:[\p{L}\p{M}]+(?:['’.][\p{L}\p{M}]+)*+|\p{N}+(?:[.,]\p{N}+)*+|_+)++"

# A word, or else one punctuation or symbol character standing outside a word.
WORD_OR_MARK = WORD + r"|[\p{P}\p{S}]"

# Sentence boundary: a run of white space right after '.', '!' or '?'.
SENTENCE = r"(?<=[.!?])\s+"

# Chapter heading at the very start of a line: the word chapter in any case,
# one space, then a digit or a roman-numeral letter.
CHAPTER = r"(?i)^chapter [\divxlc]"

# Case-sensitive chapter splitter: a bare "Chapter", or "CHAPTER" followed by
# one space and a digit or capital roman-numeral letter.
CHAPTER_SPLIT = r"Chapter|CHAPTER [\dIVXLC]"

# Lower-case letters and apostrophes, used to normalize emphasized words.
LETTERS = r"[a-z']+"

# A literal backslash followed by n (an escaped line break left in scraped
# text), or one of . , ;
BREAKS = r"\\n|[.,;]"

# An escaped line break alone.
ESCAPED_BREAK = r"\\n"

# A run of Unicode punctuation or symbol characters.
PUNCT = r"[\p{P}\p{S}]+"

# Text underlined for emphasis: a lower-case word wrapped in underscores.
EMPHASIS = r"_[a-z]+_"

# A blank line: nothing but white space.
BLANK = r"^\s*$"
