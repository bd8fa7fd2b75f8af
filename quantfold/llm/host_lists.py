"""Hosts that a training corpus does without, by category.

``WORDS`` are parts of host names between dots and hyphens; ``HOSTS`` are
sites whose names do not tell, listed with all their subdomains.
"""

WORDS = {
    "adult": "adults? porn porno sex sexy xxx nsfw nude nudes erotic erotica hentai escorts? camgirls? milf fetish",
    "gambling": "casinos? poker bets? betting jackpots? slots roulette blackjack gambling sportsbook",
    "drugs": "pills pharma viagra cialis",
    "advertising": "ads? adserver adservice track tracker clickbait",
    "spam and piracy": "spam warez keygen torrents?",
    "loans": "payday",
}
HOSTS = {
    "adult": "pornhub.com xvideos.com xnxx.com xhamster.com redtube.com youporn.com tube8.com spankbang.com "
             "chaturbate.com stripchat.com bongacams.com livejasmin.com brazzers.com onlyfans.com e-hentai.org "
             "rule34.xxx literotica.com adultfriendfinder.com",
    "gambling": "bet365.com pokerstars.com 888casino.com williamhill.com betfair.com bwin.com unibet.com 1xbet.com "
                "draftkings.com fanduel.com stake.com",
    "advertising": "doubleclick.net googlesyndication.com googleadservices.com adnxs.com taboola.com outbrain.com "
                   "criteo.com pubmatic.com rubiconproject.com popads.net propellerads.com scorecardresearch.com",
    "spam and piracy": "thepiratebay.org 1337x.to rarbg.to fitgirl-repacks.site",
}

UNWANTED = rf"(^|[.-])({'|'.join(' '.join(WORDS.values()).split())})([.-]|$)"
BLOCKED_HOSTS = tuple(" ".join(HOSTS.values()).split())
