"""Made-up web pages with labelled elements, to learn what surrounds an article.

``data-main="1"`` marks elements that hold main text, ``data-main="0"`` menus, notices, adverts and other
surroundings. A label covers everything inside the element up to the next label.
"""

PAGES = (
    """<body><header class="site-header masthead" data-main="0"><a href="/">River News</a><nav class="menu" data-main="0">
    <ul><li><a>Home</a></li><li><a>World</a></li></ul></nav></header><div class="breadcrumb" data-main="0"><a>World</a></div>
    <article data-main="1"><header data-main="1"><h1>The lake rises</h1></header><p>The lake rose two metres in a
    week, and the <a>harbour</a> closed.</p><aside class="related teaser" data-main="0"><h3>More on this</h3><p>Older floods</p></aside>
    <p>Boats were moved to the upper quay.</p><div class="share social" data-main="0"><a>Share</a></div></article>
    <section class="comments" id="comments" data-main="0"><h2>Comments</h2><p>I saw it too.</p></section>
    <footer class="site-footer" data-main="0"><p>Copyright River News</p></footer></body>""",
    """<body><div class="cookie cookies consent gdpr" role="dialog" data-main="0"><p>We use cookies.</p><button data-main="0">Accept</button></div>
    <div id="navbar" class="navigation" data-main="0"><ul><li><a>Shop</a></li></ul></div>
    <div class="sidebar side widget" data-main="0"><p>Popular posts</p></div>
    <main data-main="1"><div class="content entry" data-main="1"><h1>Baking bread</h1><p>Start with warm water and a
    little yeast.</p><ul><li>Flour</li><li>Salt</li></ul><div class="ad ads advert adverts advertisement sponsor sponsored" data-main="0"><p>Buy
    an oven</p></div><blockquote>Bread is patience.</blockquote></div>
    <form class="newsletter subscribe signup" data-main="0"><label data-main="0">Your mail</label></form></main>
    <div class="comment reply replies" data-main="0"><p>Mine sank.</p></div><div class="footer foot legal copyright" data-main="0"><p>Terms</p></div></body>""",
    """<body><div class="topbar toolbar login search" data-main="0"><a>Sign in</a></div><div class="promo ad banner" data-main="0"><p>Half price</p></div>
    <div class="content" data-main="1"><h1>Minutes of the meeting</h1><p>The board met at noon.</p>
    <header data-main="1"><h2>Votes</h2></header><table><tr><td>For</td><td>Nine</td></tr></table>
    <form data-main="0"><p>Search the minutes</p></form><aside data-main="0"><p>Next meeting in May</p></aside>
    <nav data-main="0"><a>Next page</a></nav><footer data-main="0"><p>Filed under: board</p></footer></div>
    <aside data-main="0"><p>Weather: rain</p></aside><div class="disqus respond" data-main="0"><p>Leave a reply</p></div></body>""",
    """<body><div class="alert notice notices notification warning" data-main="0"><p>Old browser</p></div><nav data-main="0"><p>Start</p></nav>
    <form data-main="0"><select><option>All</option></select><p>Search</p></form><div role="main" data-main="1">
    <article class="story" data-main="1"><h1>Snow</h1><p>It fell all night.</p><div class="recommended" data-main="0">
    <p>Read next</p></div></article></div><div role="complementary" data-main="0"><p>Tags</p></div>
    <div role="contentinfo" data-main="0"><p>Imprint</p></div><div class="popup modal overlay" data-main="0"><p>Join</p></div></body>""",
    """<body class="single has-sidebar"><div id="page" class="site"><header class="site-header" data-main="0"><a>Hill Notes</a>
    <nav class="main-navigation" data-main="0"><a>Start</a></nav></header><div class="site-content" data-main="1">
    <main class="site-main" data-main="1"><article class="post entry" data-main="1"><header class="entry-header" data-main="1">
    <h1 class="entry-title" data-main="1">A walk uphill</h1></header><div class="entry-content" data-main="1"><p>The path starts at
    the mill and climbs for an hour.</p></div><footer class="entry-footer" data-main="0"><a>Walks</a></footer></article></main></div>
    <aside class="widget-area sidebar" role="complementary" data-main="0"><p>Recent walks</p></aside>
    <footer class="site-footer" role="contentinfo" data-main="0"><p>Hill Notes</p></footer></div></body>""",
    """<body><div class="site-wrapper"><main class="site-main with-sidebar" data-main="1"><section class="post-content" data-main="1">
    <header class="post-header" data-main="1"><h1>Mending a chair</h1></header><p>Glue the joint and leave it for a day.</p></section></main>
    <div class="sidebar widget" data-main="0">x</div><div class="footer" data-main="0">x</div>
    <div class="foot" data-main="0">x</div><div class="menu" data-main="0">x</div>
    <div class="breadcrumb" data-main="0">x</div><div class="related" data-main="0">x</div>
    <div class="teaser" data-main="0">x</div><div class="share" data-main="0">x</div>
    <div class="social" data-main="0">x</div><div class="newsletter" data-main="0">x</div>
    <div class="subscribe" data-main="0">x</div><div class="signup" data-main="0">x</div>
    <div class="cookie" data-main="0">x</div><div class="cookies" data-main="0">x</div>
    <div class="consent" data-main="0">x</div><div class="gdpr" data-main="0">x</div>
    <div class="banner" data-main="0">x</div><div class="popup" data-main="0">x</div>
    <div class="modal" data-main="0">x</div><div class="overlay" data-main="0">x</div>
    <div class="recommended" data-main="0">x</div><div class="promo" data-main="0">x</div>
    <div class="navbar" data-main="0">x</div><div class="navigation" data-main="0">x</div>
    <div class="topbar" data-main="0">x</div><div class="toolbar" data-main="0">x</div>
    <div class="login" data-main="0">x</div><div class="search" data-main="0">x</div>
    <div class="legal" data-main="0">x</div><div class="copyright" data-main="0">x</div>
    <div class="disqus" data-main="0">x</div><div class="respond" data-main="0">x</div>
    <div class="reply" data-main="0">x</div><div class="replies" data-main="0">x</div>
    <div class="comment" data-main="0">x</div><div class="comments" data-main="0">x</div>
    <div class="masthead" data-main="0">x</div><div class="side" data-main="0">x</div>
    <div class="widget" data-main="0">x</div><div class="ads" data-main="0">x</div>
    <div class="advert" data-main="0">x</div><div class="adverts" data-main="0">x</div>
    <div class="advertisement" data-main="0">x</div><div class="sponsor" data-main="0">x</div>
    <div class="sponsored" data-main="0">x</div><div class="alert" data-main="0">x</div>
    <div class="notice" data-main="0">x</div><div class="notices" data-main="0">x</div>
    <div class="notification" data-main="0">x</div><div class="warning" data-main="0">x</div>
    <div role="dialog" data-main="0">x</div><form data-main="0">x</form><label data-main="0">x</label><button data-main="0">x</button>
    <article data-main="1"><nav data-main="0">x</nav></article></div></body>""",
    """<body><h1>A plain page</h1><p>Nothing here has a name, and the text is all there is of it.</p></body>""",
)
