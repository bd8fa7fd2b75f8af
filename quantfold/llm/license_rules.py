"""Signatures of licenses and rights statements, most specific first in each family.

One line per rule: label, priority, keyword, pattern.  Texts are matched as
lower-case words with one space after each, so "Apache License, Version 2.0"
reads ``apache license version 2 0``.  A pattern is tried only on texts that
contain its keyword.  Priorities: 9 full license text, 7 named version,
5 named license, 3 family or abbreviation, 1 general statement of rights.
"""

RULES = r"""
mit | 9 | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 9 | without restriction | deal in the software without restriction including without limitation the rights to use copy modify merge publish
mit | 5 | mit license | (released |licensed |distributed |available )?(under )?(the )?(terms of the )?mit license
mit | 5 | mit | (licensed|released|distributed|available|covered) under (the )?(terms of the )?mit
mit | 5 | expat | (the )?expat licen[cs]e
mit | 3 | mit | (spdx license identifier|license) mit
mit-0 | 7 | mit 0 | (the )?mit 0( license)?
mit-0 | 7 | no attribution | mit no attribution( license)?
x11 | 5 | x11 | (the )?(mit )?x11 licen[cs]e
apache-2.0 | 9 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | 7 | apache | (released |licensed |distributed )?(under )?(the )?apache licen[cs]e (version |v ?)?2( 0)?
apache-2.0 | 7 | apache | (the )?apache (software )?(license )?v?2 0
apache-2.0 | 7 | asl | asl 2 0
apache-1.1 | 7 | apache | (the )?apache (software )?licen[cs]e (version |v ?)?1 1
apache-1.0 | 7 | apache | (the )?apache (software )?licen[cs]e (version |v ?)?1 0
apache | 5 | apache license | (released |licensed |distributed )?(under )?(the )?(terms of the )?apache license
apache | 5 | apache software | (the )?apache software licen[cs]e
agpl-3.0 | 9 | affero | gnu affero general public license as published by the free software foundation either version 3
agpl-3.0 | 7 | affero | (the )?(gnu )?affero general public licen[cs]e (version |v ?)?3( 0)?
agpl-3.0 | 7 | agpl | agpl ?v? ?3( 0)?( only| or later)?
agpl | 5 | affero | (the )?(gnu )?affero (general public )?licen[cs]e
agpl | 3 | agpl | (the )?(gnu )?agpl
lgpl-3.0 | 7 | lesser | (the )?(gnu )?lesser general public licen[cs]e (version |v ?)?3( 0)?
lgpl-2.1 | 7 | lesser | (the )?(gnu )?lesser general public licen[cs]e (version |v ?)?2 1
lgpl-2.0 | 7 | library general | (the )?(gnu )?library general public licen[cs]e (version |v ?)?2( 0)?
lgpl-3.0 | 7 | lgpl | lgpl ?v? ?3( 0)?( only| or later)?
lgpl-2.1 | 7 | lgpl | lgpl ?v? ?2 1( only| or later)?
lgpl | 5 | lesser | (the )?(gnu )?lesser general public licen[cs]e
lgpl | 5 | library general | (the )?(gnu )?library general public licen[cs]e
lgpl | 3 | lgpl | (the )?(gnu )?lgpl
gpl-3.0 | 9 | either version 3 | gnu general public license as published by the free software foundation either version 3 of the license
gpl-2.0 | 9 | either version 2 | gnu general public license as published by the free software foundation either version 2 of the license
gpl-3.0 | 7 | general public | (the )?(gnu )?general public licen[cs]e (version |v ?)?3( 0)?
gpl-2.0 | 7 | general public | (the )?(gnu )?general public licen[cs]e (version |v ?)?2( 0)?
gpl-1.0 | 7 | general public | (the )?(gnu )?general public licen[cs]e (version |v ?)?1( 0)?
gpl-3.0 | 7 | gpl | (gnu )?gpl ?v? ?3( 0)?( only| or later)?
gpl-2.0 | 7 | gpl | (gnu )?gpl ?v? ?2( 0)?( only| or later)?
gpl-classpath | 7 | classpath | (with |plus )?(the )?classpath exception
gpl | 9 | free software | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | 5 | general public license | (released |licensed |distributed )?(under )?(the )?(terms of the )?(gnu )?general public license
gpl | 3 | gpl | (the )?(gnu )?gpl
gfdl-1.3 | 7 | free documentation | (the )?(gnu )?free documentation licen[cs]e (version |v ?)?1 3
gfdl-1.2 | 7 | free documentation | (the )?(gnu )?free documentation licen[cs]e (version |v ?)?1 2
gfdl | 5 | free documentation | (the )?(gnu )?free documentation licen[cs]e
gfdl | 3 | gfdl | (the )?gfdl
bsd-4-clause | 9 | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | 9 | endorse or promote | neither the name of .{1,120}may be used to endorse or promote products derived from this software
bsd-2-clause | 9 | redistribution | redistributions? in binary form must reproduce the above copyright notice this list of conditions
bsd | 9 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-4-clause | 7 | bsd | (the )?(original|old|4 clause|four clause) bsd( licen[cs]e)?
bsd-3-clause | 7 | bsd | (the )?(new|modified|revised|3 clause|three clause) bsd( licen[cs]e)?
bsd-2-clause | 7 | bsd | (the )?(simplified|freebsd|2 clause|two clause) bsd( licen[cs]e)?
bsd-4-clause | 7 | bsd 4 | bsd 4 clause( licen[cs]e)?
bsd-3-clause | 7 | bsd 3 | bsd 3 clause( licen[cs]e)?
bsd-2-clause | 7 | bsd 2 | bsd 2 clause( licen[cs]e)?
0bsd | 7 | 0bsd | (the )?0bsd( licen[cs]e)?
0bsd | 7 | zero clause | (the )?zero clause bsd( licen[cs]e)?
bsd | 5 | bsd | (the )?bsd (style )?licen[cs]e
isc | 9 | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 5 | isc | (the )?isc licen[cs]e
mpl-2.0 | 9 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 7 | mozilla | (the )?mozilla public licen[cs]e (version |v ?)?2 0
mpl-1.1 | 7 | mozilla | (the )?mozilla public licen[cs]e (version |v ?)?1 1
mpl-1.0 | 7 | mozilla | (the )?mozilla public licen[cs]e (version |v ?)?1 0
mpl-2.0 | 7 | mpl | mpl ?v? ?2 0
mpl-1.1 | 7 | mpl | mpl ?v? ?1 1
mpl | 5 | mozilla | (the )?mozilla public licen[cs]e
epl-2.0 | 7 | eclipse | (the )?eclipse public licen[cs]e (version |v ?)?2 0
epl-1.0 | 7 | eclipse | (the )?eclipse public licen[cs]e (version |v ?)?1 0
epl | 5 | eclipse | (the )?eclipse public licen[cs]e
edl-1.0 | 5 | eclipse | (the )?eclipse distribution licen[cs]e
cddl-1.1 | 7 | common development | (the )?common development and distribution licen[cs]e (version |v ?)?1 1
cddl-1.0 | 7 | common development | (the )?common development and distribution licen[cs]e (version |v ?)?1 0
cddl | 5 | common development | (the )?common development and distribution licen[cs]e
cddl | 3 | cddl | (the )?cddl
cpl-1.0 | 5 | common public | (the )?common public licen[cs]e
ipl-1.0 | 5 | ibm public | (the )?ibm public licen[cs]e
eupl-1.2 | 7 | european union | (the )?european union public licen[cs]e (version |v ?)?1 2
eupl | 5 | european union | (the )?european union public licen[cs]e
eupl | 3 | eupl | (the )?eupl
artistic-2.0 | 7 | artistic | (the )?artistic licen[cs]e (version |v ?)?2( 0)?
artistic-1.0 | 7 | artistic | (the )?artistic licen[cs]e (version |v ?)?1( 0)?
artistic | 5 | artistic | (the )?(perl )?artistic licen[cs]e
perl | 5 | same terms as perl | under the same terms as perl itself
python-2.0 | 5 | python | (the )?(python software foundation|psf|python) licen[cs]e
ruby | 5 | ruby | (the )?ruby licen[cs]e
php-3.01 | 5 | php | (the )?php licen[cs]e
zlib | 9 | express or implied | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib | 5 | zlib | (the )?zlib( libpng)? licen[cs]e
libpng | 5 | libpng | (the )?libpng licen[cs]e
boost-1.0 | 5 | boost | (the )?boost software licen[cs]e
wtfpl | 5 | wtfpl | (the )?wtfpl
wtfpl | 5 | what the fuck | do what the fuck you want to public licen[cs]e
unlicense | 9 | public domain | this is free and unencumbered software released into the public domain
unlicense | 5 | unlicense | (the )?unlicense
cc0-1.0 | 7 | cc0 | (the )?(creative commons )?cc0( 1 0)?( universal)?
cc0-1.0 | 7 | creative commons | (the )?creative commons (public domain dedication|zero)
cc-by-nc-nd | 7 | creative commons | (the )?creative commons attribution non ?commercial no ?deriv(ative)?s?
cc-by-nc-sa | 7 | creative commons | (the )?creative commons attribution non ?commercial share ?alike
cc-by-nc | 5 | creative commons | (the )?creative commons attribution non ?commercial
cc-by-nd | 5 | creative commons | (the )?creative commons attribution no ?deriv(ative)?s?
cc-by-sa | 5 | creative commons | (the )?creative commons attribution share ?alike
cc-by | 4 | creative commons | (the )?creative commons attribution
cc | 3 | creative commons | (the )?creative commons( public)?( licen[cs]e)?
cc-by-nc-nd | 7 | cc by | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | 7 | cc by | cc by nc sa( [1-4] [05])?
cc-by-nc | 5 | cc by | cc by nc( [1-4] [05])?
cc-by-nd | 5 | cc by | cc by nd( [1-4] [05])?
cc-by-sa | 5 | cc by | cc by sa( [1-4] [05])?
cc-by | 4 | cc by | cc by( [1-4] [05])?
odbl | 5 | open database | (the )?(odc )?open database licen[cs]e
odc-by | 5 | open data commons | (the )?open data commons attribution licen[cs]e
pddl | 5 | open data commons | (the )?open data commons public domain dedication( and licen[cs]e)?
ogl | 5 | open government | (the )?open government licen[cs]e
ofl-1.1 | 5 | open font | (the )?(sil )?open font licen[cs]e
openssl | 5 | openssl | (the )?openssl licen[cs]e
postgresql | 5 | postgresql | (the )?postgresql licen[cs]e
ncsa | 5 | ncsa | (the )?(university of illinois )?ncsa (open source )?licen[cs]e
afl-3.0 | 5 | academic free | (the )?academic free licen[cs]e
osl-3.0 | 5 | open software | (the )?open software licen[cs]e
ms-pl | 5 | microsoft public | (the )?microsoft public licen[cs]e
ms-rl | 5 | microsoft reciprocal | (the )?microsoft reciprocal licen[cs]e
lppl | 5 | latex project | (the )?latex project public licen[cs]e
w3c | 5 | w3c | (the )?w3c (software|document)( notice and)? licen[cs]e
unicode | 5 | unicode | (the )?unicode (data files and software )?licen[cs]e
ssplv1 | 5 | server side public | (the )?server side public licen[cs]e
busl-1.1 | 5 | business source | (the )?business source licen[cs]e
elastic-2.0 | 5 | elastic | (the )?elastic licen[cs]e( 2 0)?
commons-clause | 5 | commons clause | (the )?commons clause( license condition)?
openrail | 5 | openrail | (the )?(creativeml |bigscience )?openrail( m)?( licen[cs]e)?
openrail | 5 | open rail | (the )?(creativeml |bigscience )?open rail( m)?( licen[cs]e)?
beerware | 5 | beer | (the )?beer ?ware licen[cs]e
jsf | 5 | good not evil | the software shall be used for good not evil
cecill-2.1 | 7 | cecill | (the )?cecill (free software licen[cs]e agreement )?(version |v ?)?2 1
cecill-b | 7 | cecill b | (the )?cecill b( licen[cs]e)?
cecill-c | 7 | cecill c | (the )?cecill c( licen[cs]e)?
cecill | 5 | cecill | (the )?cecill( licen[cs]e)?
sleepycat | 5 | sleepycat | (the )?sleepycat licen[cs]e
aladdin | 5 | aladdin | (the )?aladdin free public licen[cs]e
apsl-2.0 | 7 | apple public | (the )?apple public source licen[cs]e (version |v ?)?2( 0)?
apsl | 5 | apple public | (the )?apple public source licen[cs]e
cpal-1.0 | 5 | common public attribution | (the )?common public attribution licen[cs]e
qpl-1.0 | 5 | q public | (the )?q public licen[cs]e
rpl-1.5 | 5 | reciprocal public | (the )?reciprocal public licen[cs]e
rpsl-1.0 | 5 | realnetworks | (the )?realnetworks public source licen[cs]e
sissl | 5 | sun industry | (the )?sun industry standards source licen[cs]e
spl-1.0 | 5 | sun public | (the )?sun public licen[cs]e
npl-1.1 | 5 | netscape | (the )?netscape public licen[cs]e
nokia | 5 | nokia | (the )?nokia open source licen[cs]e
nasa-1.3 | 5 | nasa | (the )?nasa open source agreement
lpl-1.02 | 5 | lucent | (the )?lucent public licen[cs]e
intel | 5 | intel open | (the )?intel open source licen[cs]e
frameworx | 5 | frameworx | (the )?frameworx open licen[cs]e
entessa | 5 | entessa | (the )?entessa public licen[cs]e
eiffel-2.0 | 5 | eiffel forum | (the )?eiffel forum licen[cs]e
ecl-2.0 | 5 | educational community | (the )?educational community licen[cs]e
fair | 5 | fair licen | (the )?fair licen[cs]e
catosl-1.1 | 5 | computer associates | (the )?computer associates trusted open source licen[cs]e
attribution-assurance | 5 | attribution assurance | (the )?attribution assurance licen[cs]e
adaptive-public | 5 | adaptive public | (the )?adaptive public licen[cs]e
motosoto | 5 | motosoto | (the )?motosoto open source licen[cs]e
multics | 5 | multics | (the )?multics licen[cs]e
naumen | 5 | naumen | (the )?naumen public licen[cs]e
nethack | 5 | nethack | (the )?nethack general public licen[cs]e
ntp | 5 | ntp | (the )?ntp licen[cs]e
oclc-2.0 | 5 | oclc | (the )?oclc research public licen[cs]e
ogtsl | 5 | open group test | (the )?open group test suite licen[cs]e
opl-1.0 | 5 | open publication | (the )?open publication licen[cs]e
oldap-2.8 | 5 | openldap | (the )?openldap public licen[cs]e
osset | 5 | osset | (the )?osset public licen[cs]e
simpl-2.0 | 5 | simple public | (the )?simple public licen[cs]e
upl-1.0 | 5 | universal permissive | (the )?universal permissive licen[cs]e
vovida | 5 | vovida | (the )?vovida software licen[cs]e
watcom-1.0 | 5 | sybase open watcom | (the )?sybase open watcom public licen[cs]e
wxwindows | 5 | wxwindows | (the )?wxwindows library licen[cs]e
x-net | 5 | x net | (the )?x net licen[cs]e
xfree86 | 5 | xfree86 | (the )?xfree86 (project )?licen[cs]e
zpl-2.1 | 7 | zope | (the )?zope public licen[cs]e (version |v ?)?2 1
zpl | 5 | zope | (the )?zope public licen[cs]e
mulan-2.0 | 5 | mulan | (the )?mulan permissive software licen[cs]e
blueoak-1.0 | 5 | blue oak | (the )?blue oak model licen[cs]e
parity-7.0 | 5 | parity public | (the )?parity public licen[cs]e
polyform-noncommercial | 5 | polyform noncommercial | (the )?polyform noncommercial licen[cs]e
polyform-small-business | 5 | polyform small | (the )?polyform small business licen[cs]e
hippocratic | 5 | hippocratic | (the )?hippocratic licen[cs]e
anti-996 | 5 | anti 996 | (the )?anti 996 licen[cs]e
cern-ohl-2.0 | 5 | cern open hardware | (the )?cern open hardware licen[cs]e
tapr-ohl | 5 | tapr | (the )?tapr open hardware licen[cs]e
solderpad | 5 | solderpad | (the )?solderpad hardware licen[cs]e
cdla-permissive | 5 | community data | (the )?community data licen[cs]e agreement permissive
cdla-sharing | 5 | community data | (the )?community data licen[cs]e agreement sharing
etalab-2.0 | 5 | etalab | (the )?etalab open licen[cs]e
dl-de-by-2.0 | 5 | datenlizenz | datenlizenz deutschland namensnennung
freetype | 5 | freetype | (the )?freetype (project )?licen[cs]e
ijg | 5 | independent jpeg | (the )?independent jpeg group licen[cs]e
imagemagick | 5 | imagemagick | (the )?imagemagick licen[cs]e
curl | 5 | curl licen | (the )?curl licen[cs]e
tcl | 5 | tcl | (the )?tcl tk licen[cs]e
vim | 5 | vim licen | (the )?vim licen[cs]e
json | 5 | json licen | (the )?json licen[cs]e
icu | 5 | icu licen | (the )?icu licen[cs]e
info-zip | 5 | info zip | (the )?info zip licen[cs]e
bzip2 | 5 | bzip2 | (the )?bzip2 licen[cs]e
snia | 5 | snia | (the )?snia public licen[cs]e
sgi-b-2.0 | 5 | sgi free | (the )?sgi free software licen[cs]e b
bitstream-vera | 5 | bitstream vera | (the )?bitstream vera (fonts )?licen[cs]e
free-art-1.3 | 5 | free art | (the )?free art licen[cs]e
llama | 5 | llama | (the )?llama [2-9]( [0-9])? community licen[cs]e
gemma | 5 | gemma | (the )?gemma terms of use
public-domain | 3 | public domain | (released |dedicated |placed |is )?(in|into|to|in to)( the)? public domain
proprietary | 5 | proprietary | (this is |the )?(proprietary and confidential|proprietary licen[cs]e|confidential and proprietary)
proprietary | 5 | unauthori | unauthori[sz]ed (copying|reproduction|distribution|use) (of .{1,60})?is (strictly )?prohibited
proprietary | 5 | end user | (the |this )?end user licen[cs]e agreement
non-commercial | 3 | for non | for non ?commercial (use|purposes|research) only
non-commercial | 3 | personal | for personal (and non commercial )?use only
all-rights-reserved | 1 | rights reserved | (copyright .{1,80})?all rights reserved
all-rights-reserved | 1 | derechos | todos los derechos reservados
all-rights-reserved | 1 | droits | tous droits réservés
all-rights-reserved | 1 | rechte | alle rechte vorbehalten
no-warranty | 1 | as is | provided (on an )?as is (basis )?without warrant(y|ies)( of any kind)?
"""


def parsed_rules(text: str = RULES) -> list[tuple[str, int, str, str]]:
    """The rules as ``(label, priority, keyword, pattern)``."""
    rows = [line.split(" | ") for line in text.strip().splitlines()]
    return [(label, int(priority), keyword, pattern) for label, priority, keyword, pattern in rows]
