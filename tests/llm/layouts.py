"""Page layouts written by hand for the tests. All texts and names in them are made up.

``{n}`` is a sentence of the article, ``[n]`` one of its short texts, ``(n)`` a short
text around it, and ``|n|`` a short or long one. The main text is what stands in braces and brackets, block by block.
"""

LAYOUTS = {
    "paragraphs": "<nav><a href=/>(1)</a> <a href=/b>(2)</a></nav><article><h1>[3]</h1><p>{4}</p><p>{5}</p></article><footer>(6)</footer>",
    "links in the text": (
        "<header><div class=logo>(1)</div></header><article><h2>[2]</h2><p>{3} <a href=/x>[4]</a> {5}</p><p><a href=/y>{6}</a></p>"
        "<p>{7}</p></article><aside><h3>(8)</h3><p>|9|</p></aside>"
    ),
    "list of links": (
        "<ul class=menu><li><a href=/>(1)</a></li><li><a href=/b>(2)</a></li></ul><article><h1>[3]</h1><p>{4}</p><ul><li><a href=/c>[5]</a></li>"
        "<li><a href=/d>[6]</a></li><li><a href=/e>[7]</a></li></ul><p>{8}</p></article><div class=footer>(9)</div>"
    ),
    "postbody with a list": (
        "<div id=top><a href=/>(1)</a></div><div class=postbody><h1>[2]</h1><p>{3}</p><ol><li>[4]</li><li><a href=/c>[5]</a></li><li>[6]</li></ol>"
        "<p>{7}</p></div><div class=sidebar><ul><li><a href=/d>(8)</a></li></ul></div>"
    ),
    "postbody with comments": (
        "<nav><ul><li><a href=/>(1)</a></li></ul></nav><div class=postbody><p>{2}</p><p>{3}</p><p>{4}</p></div>"
        "<div id=comments><h3>(5)</h3><div class=comment><b>(6)</b><p>|7|</p></div><div class=comment><p>|8|</p></div></div><footer><p>|9|</p></footer>"
    ),
    "main with a table": (
        "<div class=banner>(1)</div><main><h1>[2]</h1><p>{3}</p><table><tr><th>[4]<th>[5]<tr><td>[6]<td><a href=/z>[7]</a></table><p>{8}</p></main>"
        "<form><label>(9)</label></form>"
    ),
    "quotes and headings": (
        "<div class=cookie-notice><p>|1|</p></div><div class=entry-content><h1>[2]</h1><p>{3}</p><h2>[4]</h2><blockquote><p>{5}</p></blockquote>"
        "<h2>[6]</h2><p>{7}</p></div><div class=related-posts><a href=/r>(8)</a></div>"
    ),
    "reader replies in a list": (
        "<header><h2>(1)</h2></header><section class=story><h1>[2]</h1><p>{3}</p><p>{4} <a href=/m>[5]</a>.</p></section>"
        "<ol class=commentlist><li><cite>(6)</cite><p>|7|</p></li><li><p>|8|</p></li></ol><div id=footer>(9)</div>"
    ),
    "advert inside": (
        "<nav>(1)</nav><article><header><h1>[2]</h1></header><p>{3}</p><div class=advert>(4)</div><p>{5}</p><ul><li>{6}</li><li>{7}</li></ul></article>"
        "<section class=newsletter><form><p>|8|</p></form></section>"
    ),
    "nested boxes": (
        "<div class=wrapper><div class=header><a href=/>(1)</a></div><div class=content><div class=text><h1>[2]</h1><div>{3}</div><div>{4}</div>"
        "<div>{5} <a href=/q>[6]</a></div></div></div><div class=widget><h4>(7)</h4><p>|8|</p></div></div><footer>(9)</footer>"
    ),
}
