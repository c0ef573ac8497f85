"""Labelled example pages for the content model: common layouts, with made-up text.

`data-main` marks an element that holds the article, `data-extra` one inside it that doesn't belong.
"""

from __future__ import annotations

from itertools import cycle, islice

SENTENCES = (
    "The old bridge was closed in spring, and the town has waited for a new one since then.",
    "Nobody knew how long the repair would take.",
    "After three months the council agreed on a plan that most people could accept, although it cost more "
    "than anyone had expected and left two smaller roads without lights.",
    "Work begins on Monday.",
    "Visitors can reach the harbour by ferry, which leaves every half hour until late in the evening.",
)

WRAPPERS = (
    "<article data-main>{}</article>", "<main data-main>{}</main>", "<main><article data-main>{}</article></main>",
    "<div id='content'><div class='post-body' data-main>{}</div></div>", "<div class='entry-content' data-main>{}</div>",
    "<section class='story article-text' data-main>{}</section>", "<div><div data-main>{}</div></div>",
    "<div class='wrapper'><article class='post' data-main>{}</article></div>",
    "<table><tr><td data-main>{}</td></tr></table>", "<div data-main>{}</div>", "<div class='content' data-main>{}</div>",
)

BODIES = (
    "<h1>A new bridge</h1><p>{0}</p><p>{1}</p><p>{2}</p>",
    "<header><h1>What the town plans next</h1></header><p>{2} {0}</p><h2>The cost</h2><p>{3}</p><p>{4}</p>",
    "<h1>Getting there</h1><p>{0}</p><ul><li>{1}</li><li>By ferry</li><li>{4}</li></ul><p>{2}</p>",
    "<h2>Notes</h2><blockquote><p>{2}</p></blockquote><p>{3}</p><pre>a = 1</pre><p>{0} <a href='x'>See the plan</a>.</p>",
    "<p>{1}</p><p>{3}</p>", "{0}<br>{2}", "<h1>Times</h1><table><tr><th>Ferry</th><td>10:30</td></tr></table><p>{4}</p>",
    "<h1>News</h1><div><p>{0}</p><p>{4}</p></div><figure><figcaption>The bridge in May</figcaption></figure><p>{2}</p>",
    "<h1>News</h1><p>{0}</p><div class='ad advert' data-extra>Buy two tickets and save.</div><p>{2}</p>",
    "<p>{4}</p><aside class='related' data-extra><a href='x'>Read also: the tunnel</a></aside><p>{0}</p>",
    "<h1>News</h1><div class='share social' data-extra><a href='x'>Share</a></div><p>{2}</p><p>{1}</p>",
    "<h1><a href='x'>A new bridge</a></h1><p>{0}</p><h2><a href='x'>The cost</a></h2><p>{2}</p><ul><li><a href='x'>The "
    "council's plan</a></li><li><a href='x'>Roads without lights</a></li><li><a href='x'>Ferry</a></li></ul><p>{4}</p>",
    "<h2><a href='x'>Getting there</a></h2><p>{2}</p><p><a href='x'>{1}</a></p><h3>References</h3><ol><li><a href='x'>Report on "
    "the old bridge, 2019</a></li><li><a href='x'>Town council: minutes of May.</a></li><li>Harbour office, <a href='x'>"
    "Timetable of all ferries</a></li></ol>",
    "<h1>News</h1><p>{0}</p><div class='NAME'><p>{2}</p></div><p>{4}</p>", "<p>{2}</p><div class='NAME'><p>{1}</p><p>{0}</p></div>",
    "<p>{4}</p><section class='NAME'><h2>The cost</h2><p>{0}</p></section>", "<h1>News</h1><div class='NAME'>{4}</div><p>{2}</p>",
    "<p>{0}</p><p>{2}</p><section class='comments' data-extra><h3>Comments</h3><p>{1}</p><p>{4}</p></section>",
    "<h1>News</h1><p>{2}</p><div id='comments' data-extra><div class='comment'><p>{0}</p></div></div>",
    "<p>{4}</p><p>{0}</p><nav data-extra><p>{1}</p><a href='x'>Next</a></nav>", "<nav data-extra><p>{2}</p></nav><h1>News</h1><p>{0}</p>",
    "<h1>News</h1><p>{4}</p><ul><li><a href='x'>The cost</a></li><li><a href='x'>Ferry</a></li></ul><p>{2}</p>",
    "<p>{1}</p><div class='NAME'><p>{4}</p></div>",
    "<p>{2}</p><p>{0}</p><p>{4}</p>", "<p>{0}</p><p>{2}</p>", "<p>{4}</p><p>{1}</p>", "{4}<br>{0}",
    "<p>{2}</p><p>{4}</p><p>{0}</p>", "<p>{0}</p><p>{4}</p>",
)

# Class names of blocks in articles, for NAME above. Their words name menus, notices and the like elsewhere.
NAMES = ("section-top", "top", "menu-of-the-day", "recipe-notice", "search-results", "comment-by-author", "ad-hoc", "related-work",
         "header-image", "footer-note", "banner-text", "share-price", "social-history", "legal-basis", "form-of-government", "top")

BEFORE = (
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact</a></li></ul></nav>",
    "<header><div class='logo'>The Daily Town</div><a href='/'>Home</a></header>",
    "<div id='menu' class='menu navigation'><a href='/'>Home</a> <a href='/n'>News</a></div>",
    "<div class='cookie-notice banner consent'><p>{0}</p><button>Accept</button></div>",
    "<div class='ad'>{1}</div>", "<div class='ads sponsored promo'><p>{2}</p></div>",
    "<form class='search'><label>Search this site</label></form>", "<div class='breadcrumbs'><a href='/'>Home</a> / News</div>",
    "<div class='notice alert'>{3}</div>", "<div role='banner' class='top header'><p>{3}</p></div>",
)

AFTER = (
    "<footer>&copy; Town Press. {3}</footer>", "<footer><p>{1}</p><p>&copy; 2020</p></footer>",
    "<div id='comments' class='comments'><h3>Comments</h3><div class='comment'><p>{0} {1}</p></div><div class='comment'>"
    "<p>{2}</p></div></div>", "<section class='comment-list discussion'><p>{4}</p><p>{1}</p></section>",
    "<aside class='sidebar'><h3>Most read</h3><p>{0}</p><ul><li><a href='x'>The tunnel</a></li></ul></aside>",
    "<aside><p>{2}</p></aside>", "<div id='footer' class='footer legal'>{1} All rights reserved.</div>",
    "<form class='newsletter subscribe'><p>{0}</p><label>Your address</label></form>",
    "<div class='related recommended'><h3>More</h3><a href='x'>The tunnel</a><p>{4}</p></div>",
    "<div class='sidebar widget'><p>{0}</p></div>", "<div class='popup modal overlay'><p>{4}</p></div>",
)


def labelled_pages(count: int = 1160) -> list[str]:
    """Pages that combine every layout with every kind of article and surroundings in turn."""
    pages = []
    for k in range(count):
        text = SENTENCES[k % 5:] + SENTENCES[:k % 5]
        before = islice(cycle(BEFORE), k * 3 % 10, k * 3 % 10 + k % 4)
        after = islice(cycle(AFTER), k * 5 % 11, k * 5 % 11 + (k // 2) % 4)
        article = WRAPPERS[k % 11].format(BODIES[k % 29]).replace("NAME", NAMES[k // 29 % len(NAMES)])
        pages.append(f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>".format(*text))
    return pages
