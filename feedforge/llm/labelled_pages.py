"""Small made-up pages from which the weights of page elements are learnt.

``[[`` and ``]]`` enclose the words that a reader would call the page's content.
"""

PAGES = [
    """<header class="site-header"><a href="/">Daily Post</a></header><nav class="menu"><ul><li><a>Home</a></li>
    <li><a>World</a></li><li><a>Sport</a></li></ul></nav><main><article><h1>[[Rain returns to the valley]]</h1>
    <p>[[After nine dry weeks the river rose again on Monday and farmers opened the sluices.]]</p>
    <p>[[The council expects more rain before the weekend.]]</p></article></main>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a>Bus fares</a></li></ul></aside>
    <footer><p>Copyright Daily Post. All rights reserved.</p></footer>""",
    """<div id="cookie-notice" class="banner notice">We use cookies to improve this site.</div><div class="navbar"><a>Start</a>
    <a>Shop</a></div><div class="content"><h1>[[How to sharpen a chisel]]</h1><p>[[Hold the blade flat on the stone
    and <b>push it forward</b> with even pressure.]]</p><div class="ad">Buy three tools and pay for two.</div>
    <p>[[Turn it over and remove the burr.]]</p></div><div class="comments"><h3>Comments</h3><p>Great, thank you!</p>
    <p>Mine broke after a day.</p></div><div class="footer">Imprint and contact</div>""",
    """<body><div class="topbar">Call us today</div><article class="post"><h2>[[A week on the island]]</h2>
    <p>[[The ferry leaves at six, so we slept on deck.]]<br>[[Nobody minded.]]</p><ul><li>[[Bring water]]</li>
    <li>[[Bring a hat]]</li></ul></article><form class="newsletter subscribe"><label>Your mail address</label>
    <button>Sign up now</button></form><section class="related"><h3>You may also like</h3><a>Ten quiet beaches</a>
    </section><footer class="site-footer">Made by hand in the north</footer></body>""",
    """<nav><a>Docs</a><a>Download</a></nav><div class="breadcrumbs"><a>Docs</a> / <a>Install</a></div>
    <div id="main" class="main-content"><h1>[[Install the package]]</h1><p>[[Unpack the archive and start the program.]]</p>
    <pre>[[run setup]]</pre><blockquote>[[Keep the old folder until it works.]]</blockquote></div>
    <aside><p>Sponsored: faster servers for less</p></aside><footer>Licence and privacy</footer>""",
    """<div class="header"><span>The Gazette</span></div><div class="ads advert">New cars from Monday</div>
    <div class="article-body"><h1>[[Museum opens its cellar]]</h1><p>[[Visitors can see the old machines for the
    first time since the fire.]]</p><table><tr><td>[[Adults]]</td><td>[[five coins]]</td></tr></table></div>
    <div class="share social"><a>Share</a><a>Mail</a></div><div id="comments" class="comment-list"><div class="comment">
    I went there as a child.</div></div><div class="modal popup">Subscribe to read on</div><footer>Contact</footer>""",
    """<p>[[This page has no frame at all.]]</p><p>[[It is only text, with <i>one</i> word set apart.]]</p>""",
    """<header><nav><a>Blog</a></nav></header><main><header><h1>[[Bread without kneading]]</h1></header><p>[[Mix, wait a
    day, bake.]]</p><form><input><button>Rate this recipe</button></form><section><h2>[[Flour]]</h2><p>[[Any strong flour
    works.]]</p></section></main><div class="promo promotion">Order our cook book</div><footer>Kitchen notes</footer>""",
]
