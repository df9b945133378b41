"""Signatures of licenses and rights notices, most specific first within a label.

Each line of ``RULES`` reads ``label | weight | keyword | pattern``. Patterns are regular expressions over words in lower case
with one space between them, so ``CC-BY 4.0`` reads ``cc by 4 0``; they match whole words. A pattern is tried only on texts that
hold its keyword. The weight says how sure a match makes a license: 3 for a grant or a tag, 2 for a full name or an address,
1 for a mention.
"""

from __future__ import annotations

RULES = r"""
apache-2.0 | 3 | apache | licensed under (the )?apache (software )?license,?( version)? 2( 0)?
apache-2.0 | 3 | apache | spdx license identifier apache 2 0
apache-2.0 | 3 | apache | (released|distributed|available|provided) under (the )?(terms of )?(the )?apache license( version)? 2( 0)?
apache-2.0 | 2 | apache | apache (software )?license( version)? 2( 0)?
apache-2.0 | 2 | apache | apache org licenses license 2 0
apache-2.0 | 2 | apache | opensource org licenses? apache 2 0
apache-2.0 | 1 | apache | apache 2 0 licensed?
apache-1.1 | 3 | apache | spdx license identifier apache 1 1
apache-1.1 | 2 | apache | apache (software )?license( version)? 1 1
apache-1.0 | 3 | apache | spdx license identifier apache 1 0
apache-1.0 | 2 | apache | apache (software )?license( version)? 1 0
apache | 2 | apache | licensed under (the )?apache license
apache | 1 | apache | apache licensed?
mit | 3 | mit | (licensed|released|distributed|available|provided) under (the )?(terms of )?(the )?mit licen[cs]e
mit | 3 | mit | spdx license identifier mit
mit | 3 | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 2 | mit | opensource org licenses? mit
mit | 2 | mit | the mit licen[cs]e( mit)?
mit | 1 | mit | mit licen[cs]ed?
mit-0 | 3 | mit | spdx license identifier mit 0
mit-0 | 2 | mit | mit no attribution( license)?
x11 | 3 | x11 | spdx license identifier x11
x11 | 2 | x11 | (the )?x11 license
expat | 2 | expat | (the )?expat license
isc | 3 | isc | (licensed|released|distributed) under (the )?isc license
isc | 3 | isc | spdx license identifier isc
isc | 3 | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 2 | isc | (the )?isc license
bsd-4-clause | 3 | bsd | spdx license identifier bsd 4 clause
bsd-4-clause | 3 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause | 2 | bsd | (original bsd license|bsd 4 clause|4 clause bsd)( license)?
bsd-3-clause | 3 | bsd | spdx license identifier bsd 3 clause
bsd-3-clause | 3 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | 2 | bsd | (new bsd license|modified bsd license|revised bsd license|bsd 3 clause|3 clause bsd)( license)?
bsd-2-clause | 3 | bsd | spdx license identifier bsd 2 clause
bsd-2-clause | 2 | bsd | (simplified bsd license|bsd 2 clause|2 clause bsd)( license)?
bsd-2-clause | 2 | freebsd | (the )?freebsd license
0bsd | 3 | 0bsd | spdx license identifier 0bsd
0bsd | 2 | bsd | (zero clause bsd|bsd zero clause)( license)?
bsd | 3 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | 3 | bsd | (licensed|released|distributed) under (the )?(a )?bsd( style)? license
bsd | 1 | bsd | bsd( style)? licensed?
gpl-3.0 | 3 | gnu | licensed under (the )?gnu general public license( version| v)? 3( 0)?
gpl-3.0 | 3 | gnu | gnu general public license as published by the free software foundation either version 3
gpl-3.0 | 3 | gpl | spdx license identifier gpl 3 0( only| or later)?
gpl-3.0 | 2 | general | (gnu )?general public license( gpl)?( version| v)? ?3( 0)?
gpl-3.0 | 2 | gpl | gnu org licenses gpl 3 0
gpl-3.0 | 2 | gpl | (gnu )?gpl( version| v)? 3( 0)?
gpl-3.0 | 2 | gplv3 | (gnu )?gplv3
gpl-2.0 | 3 | gnu | licensed under (the )?gnu general public license( version| v)? 2( 0)?
gpl-2.0 | 3 | gnu | gnu general public license as published by the free software foundation either version 2
gpl-2.0 | 3 | gpl | spdx license identifier gpl 2 0( only| or later)?
gpl-2.0 | 2 | general | (gnu )?general public license( gpl)?( version| v)? ?2( 0)?
gpl-2.0 | 2 | gpl | gnu org licenses (old licenses )?gpl 2 0
gpl-2.0 | 2 | gpl | (gnu )?gpl( version| v)? 2( 0)?
gpl-2.0 | 2 | gplv2 | (gnu )?gplv2
gpl-1.0 | 3 | gpl | spdx license identifier gpl 1 0( only| or later)?
gpl-1.0 | 2 | gpl | (gnu )?gpl( version| v) 1( 0)?
gpl | 3 | gnu | (licensed|released|distributed|available) under (the )?(terms of )?(the )?gnu general public license
gpl | 3 | gnu | you can redistribute it and or modify it under the terms of the gnu general public license
gpl | 2 | gnu | gnu general public license
gpl | 2 | gnu | gnu org licenses gpl
gpl | 2 | gnu | gnu gpl
gpl | 1 | gpl | gpl licensed?
lgpl-3.0 | 3 | lgpl | spdx license identifier lgpl 3 0( only| or later)?
lgpl-3.0 | 2 | lesser | (gnu )?lesser general public license( lgpl)?( version| v)? 3( 0)?
lgpl-3.0 | 2 | lgpl | (gnu )?lgpl( version| v)? 3( 0)?
lgpl-3.0 | 2 | lgplv3 | (gnu )?lgplv3
lgpl-2.1 | 3 | lgpl | spdx license identifier lgpl 2 1( only| or later)?
lgpl-2.1 | 2 | lesser | (gnu )?lesser general public license( lgpl)?( version| v)? 2 1
lgpl-2.1 | 2 | lgpl | (gnu )?lgpl( version| v)? 2 1
lgpl-2.0 | 3 | lgpl | spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.0 | 2 | library | (gnu )?library general public license( version| v)?( 2( 0)?)?
lgpl | 2 | lesser | (gnu )?lesser general public license
lgpl | 2 | lgpl | gnu lgpl
lgpl | 1 | lgpl | lgpl licensed?
agpl-3.0 | 3 | agpl | spdx license identifier agpl 3 0( only| or later)?
agpl-3.0 | 2 | affero | (gnu )?affero general public license( version| v)? 3( 0)?
agpl-3.0 | 2 | agpl | (gnu )?agpl( version| v)? 3( 0)?
agpl-3.0 | 2 | agplv3 | (gnu )?agplv3
agpl | 2 | affero | (gnu )?affero general public license
agpl | 1 | agpl | agpl licensed?
gfdl-1.3 | 3 | gfdl | spdx license identifier gfdl 1 3( only| or later)?
gfdl-1.3 | 2 | documentation | (gnu )?free documentation license( version| v)? 1 3
gfdl-1.2 | 3 | gfdl | spdx license identifier gfdl 1 2( only| or later)?
gfdl-1.2 | 2 | documentation | (gnu )?free documentation license( version| v)? 1 2
gfdl | 2 | documentation | gnu free documentation license
gfdl | 1 | gfdl | (gnu )?gfdl( licensed?)?
mpl-2.0 | 3 | mozilla | subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 3 | mpl | spdx license identifier mpl 2 0
mpl-2.0 | 2 | mozilla | mozilla public license( version| v)? 2( 0)?
mpl-2.0 | 2 | mozilla | mozilla org mpl 2 0
mpl-1.1 | 3 | mpl | spdx license identifier mpl 1 1
mpl-1.1 | 2 | mozilla | mozilla public license( version| v)? 1 1
mpl-1.0 | 2 | mozilla | mozilla public license( version| v)? 1 0
mpl | 2 | mozilla | mozilla public license
epl-2.0 | 3 | epl | spdx license identifier epl 2 0
epl-2.0 | 2 | eclipse | eclipse public license( version| v)? 2( 0)?
epl-1.0 | 3 | epl | spdx license identifier epl 1 0
epl-1.0 | 2 | eclipse | eclipse public license( version| v)? 1( 0)?
epl | 2 | eclipse | eclipse public license
edl-1.0 | 2 | eclipse | eclipse distribution license( version| v)?( 1 0)?
cddl-1.1 | 2 | cddl | cddl( version| v)? 1 1
cddl-1.0 | 3 | cddl | spdx license identifier cddl 1 0
cddl-1.0 | 2 | distribution | common development and distribution license( version| v)?( 1 0)?
cpl-1.0 | 2 | common | common public license( version| v)?( 1 0)?
ipl-1.0 | 2 | ibm | ibm public license( version| v)?( 1 0)?
eupl-1.2 | 3 | eupl | spdx license identifier eupl 1 2
eupl-1.2 | 2 | eupl | eupl( version| v)? 1 2
eupl-1.1 | 2 | eupl | eupl( version| v)? 1 1
eupl | 2 | european | european union public licen[cs]e
artistic-2.0 | 3 | artistic | spdx license identifier artistic 2 0
artistic-2.0 | 2 | artistic | (the )?artistic license( version| v)? 2( 0)?
artistic-1.0 | 3 | artistic | spdx license identifier artistic 1 0
artistic-1.0 | 2 | artistic | (the )?artistic license( version| v)? 1( 0)?
artistic | 2 | artistic | (the )?artistic license
perl | 3 | perl | under the same terms as perl( 5)?( itself)?
python-2.0 | 3 | python | spdx license identifier python 2 0
python-2.0 | 2 | python | python software foundation license( version| v)?( 2)?
php-3.01 | 3 | php | spdx license identifier php 3 01
php-3.01 | 2 | php | (the )?php license( version| v)?( 3 01)?
ruby | 3 | ruby | spdx license identifier ruby
ruby | 2 | ruby | (the )?ruby license
postgresql | 3 | postgresql | spdx license identifier postgresql
postgresql | 2 | postgresql | (the )?postgresql licen[cs]e
zlib | 3 | zlib | spdx license identifier zlib
zlib | 3 | misrepresented | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | 2 | zlib | (the )?zlib( libpng)? license
libpng | 2 | libpng | (the )?libpng license
openssl | 3 | openssl | this product includes software developed by the openssl project
openssl | 2 | openssl | (the )?openssl license
curl | 3 | curl | spdx license identifier curl
ntp | 3 | ntp | spdx license identifier ntp
ncsa | 3 | ncsa | spdx license identifier ncsa
ncsa | 2 | ncsa | (university of illinois )?ncsa open source license
w3c | 2 | w3c | w3c software( notice and| and document)? license
unicode | 2 | unicode | unicode (inc )?license agreement( data files and software)?
ofl-1.1 | 3 | ofl | spdx license identifier ofl 1 1
ofl-1.1 | 2 | sil | sil open font license( version| v)?( 1 1)?
bsl-1.0 | 3 | bsl | spdx license identifier bsl 1 0
bsl-1.0 | 2 | boost | boost software license( version| v)?( 1 0)?
busl-1.1 | 3 | busl | spdx license identifier busl 1 1
busl-1.1 | 2 | business | business source license( version| v)?( 1 1)?
sspl-1.0 | 3 | sspl | spdx license identifier sspl 1 0
sspl-1.0 | 2 | server | server side public license( version| v)?( 1( 0)?)?
elastic-2.0 | 3 | elastic | spdx license identifier elastic 2 0
elastic-2.0 | 2 | elastic | elastic license( version| v)? 2( 0)?
commons-clause | 2 | commons | commons clause( license condition)?( v)?( 1 0)?
polyform | 2 | polyform | polyform (noncommercial|small business|perimeter|shield|strict|free trial|internal use) license
unlicense | 3 | unlicense | spdx license identifier unlicense
unlicense | 3 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 2 | unlicense | unlicense org|the unlicense
wtfpl | 3 | wtfpl | spdx license identifier wtfpl
wtfpl | 2 | fuck | do what the fuck you want to public license
wtfpl | 1 | wtfpl | wtfpl( license)?
beerware | 2 | beer | (the )?beer ware license
ms-pl | 3 | ms | spdx license identifier ms pl
ms-pl | 2 | microsoft | microsoft public license( ms pl)?
ms-rl | 3 | ms | spdx license identifier ms rl
ms-rl | 2 | microsoft | microsoft reciprocal license( ms rl)?
afl-3.0 | 2 | academic | academic free license( version| v)?( 3 0)?
osl-3.0 | 2 | open | open software license( version| v)?( 3 0)?
cecill | 2 | cecill | cecill( free software)? licen[cs]e|licence cecill
ecl-2.0 | 2 | educational | educational community license( version| v)?( 2 0)?
upl-1.0 | 2 | universal | universal permissive license( version| v)?( 1 0)?
blueoak-1.0.0 | 2 | blue | blue oak model license( version| v)?( 1 0 0)?
mulan-psl-2.0 | 2 | mulan | mulan p(ermissive )?s(oftware )?l(icense)?( version| v)?( 2)?
hippocratic | 2 | hippocratic | (the )?hippocratic license
vim | 2 | vim | (the )?vim license
json | 3 | evil | the software shall be used for good not evil
cc0-1.0 | 3 | cc0 | spdx license identifier cc0 1 0
cc0-1.0 | 2 | cc0 | cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0 | 2 | creativecommons | creativecommons org publicdomain zero( 1 0)?
cc0-1.0 | 2 | creative | creative commons zero( 1 0)?
pd-mark | 2 | creativecommons | creativecommons org publicdomain mark( 1 0)?
cc-by-nc-nd-4.0 | 2 | nc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | 2 | nc | cc by nc nd 3 0
cc-by-nc-nd | 2 | nc | cc by nc nd
cc-by-nc-nd | 2 | creative | creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-nd | 2 | creativecommons | creativecommons org licenses by nc nd
cc-by-nc-sa-4.0 | 2 | nc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | 2 | nc | cc by nc sa 3 0
cc-by-nc-sa | 2 | nc | cc by nc sa
cc-by-nc-sa | 2 | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc-sa | 2 | creativecommons | creativecommons org licenses by nc sa
cc-by-nc-4.0 | 3 | nc | licensed under (a )?cc by nc 4 0
cc-by-nc-4.0 | 2 | nc | cc by nc 4 0
cc-by-nc-3.0 | 2 | nc | cc by nc 3 0
cc-by-nc | 2 | nc | cc by nc
cc-by-nc | 2 | creative | creative commons attribution non ?commercial
cc-by-nc | 2 | creativecommons | creativecommons org licenses by nc
cc-by-nd-4.0 | 2 | nd | cc by nd 4 0
cc-by-nd | 2 | nd | cc by nd
cc-by-nd | 2 | creative | creative commons attribution no ?deriv(ative)?s
cc-by-nd | 2 | creativecommons | creativecommons org licenses by nd
cc-by-sa-4.0 | 3 | sa | licensed under (a )?cc by sa 4 0
cc-by-sa-4.0 | 2 | sa | cc by sa 4 0
cc-by-sa-3.0 | 2 | sa | cc by sa 3 0
cc-by-sa | 2 | sa | cc by sa
cc-by-sa | 2 | creative | creative commons attribution share ?alike
cc-by-sa | 2 | creativecommons | creativecommons org licenses by sa
cc-by-4.0 | 3 | cc | licensed under (a )?cc by 4 0
cc-by-4.0 | 2 | cc | cc by 4 0
cc-by-4.0 | 2 | creative | creative commons attribution 4 0( international)?
cc-by-4.0 | 2 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | 2 | cc | cc by 3 0
cc-by-3.0 | 2 | creative | creative commons attribution 3 0( unported)?
cc-by | 2 | creative | creative commons attribution
cc-by | 2 | creativecommons | creativecommons org licenses by
cc | 2 | creative | licensed under (a |the )?creative commons
cc | 1 | creative | creative commons licen[cs]e
odbl-1.0 | 2 | odbl | odbl( version| v)?( 1 0)?
odbl-1.0 | 2 | database | open database license( version| v)?( 1 0)?
odc-by-1.0 | 2 | data | open data commons attribution license( version| v)?( 1 0)?
pddl-1.0 | 2 | domain | (open data commons )?public domain dedication and licen[cs]e
ogl-3.0 | 2 | government | open government licen[cs]e( version| v)? 3( 0)?
ogl | 2 | government | open government licen[cs]e
cdla-permissive-2.0 | 2 | cdla | cdla permissive 2 0
cdla-permissive-1.0 | 2 | cdla | cdla permissive 1 0
cdla-sharing-1.0 | 2 | cdla | cdla sharing 1 0
openrail | 2 | openrail | (bigscience |creativeml )?openrail( m)?( license)?
openrail | 2 | responsible | responsible ai license
public-domain | 3 | domain | (released|placed|dedicated) (in|into|to) the public domain
public-domain | 2 | domain | this (work|text|file|document|book|image) is in the public domain
non-commercial | 2 | commercial | for (personal and )?non commercial use only
non-commercial | 2 | noncommercial | for (personal and )?noncommercial use only
no-reuse | 3 | prohibited | (unauthori[sz]ed )?(copying|reproduction|duplication|distribution|use)( or (copying|reproduction|duplication|distribution|use))* (without (prior )?(written )?permission )?is (strictly )?prohibited
no-reuse | 3 | reproduced | no part of this (publication|book|work|document|site) may be reproduced
no-reuse | 2 | permission | may not be (reproduced|copied|redistributed|republished)( or \w+)* without (the )?(prior |express )*(written )?permission
no-reuse | 2 | permission | (used|reprinted|reproduced) (with|by) permission( of)?
proprietary | 3 | proprietary | (confidential and proprietary|proprietary and confidential)
proprietary | 2 | proprietary | proprietary (software )?license
some-rights | 2 | some | some rights reserved
no-rights | 2 | no | no rights reserved
reserved | 2 | copyright | copyright( c)?( \d{4}){1,4}( [^ ]+){1,6} all rights reserved
reserved | 2 | alle | alle rechte vorbehalten
reserved | 2 | tous | tous droits réservés
reserved | 2 | derechos | todos los derechos reservados
reserved | 2 | diritti | tutti i diritti riservati
reserved | 2 | direitos | todos os direitos reservados
"""
