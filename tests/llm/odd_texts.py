"""Small odd texts made up for the tests: empty, null, very long, tied, repeated, with rare white space."""

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "a\tb\x0bc\x0cd\re", "x y z", " ", "word\x1cjoined",
    "same line\nsame line\n\nsame line \nother", "a b c a b c a b c", "ÀÉ éà ß ÀÉ éà ß ÀÉ", "日本語 テキスト 日本語",
    "😀 😀 😀 😀", "a a a a a", "end\n", "\nstart", "<p>*** & $5 | #tag %", "same line\nsame line\n\nsame line \nother",
    "the cat sat on the mat and the dog sat on the log " * 60, "Long" + "g" * 50_000 + " tail", "w " * 30_000,
    " ".join(f"word{i}" for i in range(30_000)),
]
