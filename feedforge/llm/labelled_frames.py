"""Made-up pages in many layouts: names that sites give to their articles and to what stands around them.

Every article is put among several of the surrounding parts, before, behind and inside it.
"""

from __future__ import annotations

#: Opening tags of elements that hold an article, with a title and a sentence of it.
ARTICLES = [
    ('<div class="entry-content">', "Planting garlic", "Put the cloves in the ground before the first frost."),
    ('<div class="post-body">', "Der alte Hafen", "Im Winter liegen hier nur noch drei Boote."),
    ('<section class="story">', "The last tram", "It left at midnight with two people on board."),
    ('<div class="article__text">', "Une journée au marché", "Les premiers clients arrivent avant le soleil."),
    ('<div id="content" class="beitrag">', "Brot aus dem Topf", "Der Teig ruht über Nacht im Keller."),
    ('<div class="contenido">', "El puente nuevo", "Los vecinos lo cruzan desde el lunes."),
    ('<div class="markdown-body">', "Reading the log", "Each line begins with the time of the event."),
    ('<div class="parser-output">', "Granite", "Granite is a coarse rock that cools slowly."),
    ('<main class="page-content">', "Opening hours", "The library is open until eight on weekdays."),
    ('<div class="text">', "Il lago", "La barca parte ogni mattina alle sette."),
    ("<td>", "Repairing a clock", "Take the hands off before you open the case."),
    ("<div>", "Notes on rain", "It rained on nineteen days of the month."),
]
#: Opening tags of what surrounds articles, with the words in it.
SURROUNDINGS = [
    ('<div id="disqus_thread">', "I have seen this too, many years ago."),
    ('<div class="kommentare">', "Sehr schön geschrieben, vielen Dank!"),
    ('<section class="commentaires">', "Merci pour cet article."),
    ('<div class="comentarios">', "No estoy de acuerdo con esto."),
    ('<ol class="commentlist">', "Does this also work in summer?"),
    ('<div id="respond" class="reply">', "Leave a reply and your name."),
    ('<div class="discussion responses">', "My neighbour says the opposite."),
    ('<div class="recirculation">', "More stories that you may like"),
    ('<div class="recommended">', "Readers also opened these pages"),
    ('<div class="trending popular">', "Seven things that everybody reads now"),
    ('<aside class="widget">', "Archive by month and by author"),
    ('<div class="sponsored sponsor">', "Paid content: a sofa for every room"),
    ('<div class="werbung anzeige">', "Jetzt zwei Monate kostenlos testen"),
    ('<div class="publicidad">', "Compra hoy y paga en enero"),
    ('<div class="consent gdpr">', "We and our partners store data on your device."),
    ('<div class="paywall subscription">', "Subscribe now to go on reading"),
    ('<div class="author-bio byline">', "The author lives by the sea."),
    ('<div class="tags taxonomy">', "garden winter soil"),
    ('<div role="navigation">', "Start News Contact"),
    ('<div role="complementary">', "Weather: cloudy, nine degrees"),
    ('<div role="contentinfo">', "All rights reserved"),
    ('<div class="pagination pager">', "Previous page Next page"),
    ('<div class="toolbar print">', "Print this page or send it"),
    ('<div class="login account">', "Sign in or open an account"),
]


def _part(opening: str, words: str) -> str:
    return f"{opening}<p>{words}</p></{opening[1:].partition(' ')[0].rstrip('>')}>"


def framed_pages(count: int = 48) -> list[str]:
    """Pages of the articles above, each among five of the surroundings; their content is marked as in ``PAGES``."""
    pages = []
    for i in range(count):
        opening, title, sentence = ARTICLES[i % len(ARTICLES)]
        before, inside, *behind = (_part(*SURROUNDINGS[(5 * i + k) % len(SURROUNDINGS)]) for k in range(5))
        article = f"{opening}<h1>[[{title}]]</h1><p>[[{sentence}]]</p>{inside if i % 3 else ''}<p>[[More on this is in the second part of]] <a>[[{title}]]</a></p>"
        article += f"</{opening[1:].partition(' ')[0].rstrip('>')}>"
        menu = "<a>Home</a> <a>News</a> <a>Contact</a>"
        if opening == "<td>":
            article = f"<table><tr><td>{menu}</td>{article}</tr></table>"
        else:
            menu = f"<ul>{''.join(f'<li>{link}</li>' for link in menu.split(' '))}</ul>"
            article = menu + article
        pages.append(f"{before}{article}{''.join(behind)}")
    return pages
