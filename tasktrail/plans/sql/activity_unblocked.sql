-- Events whose URL holds none of the blocklist entries (case-sensitive substrings).
SELECT * FROM ({{activity_events}})
WHERE web_url IS NOT NULL
  AND NOT (contains(web_url, 'localhost') OR contains(web_url, 'moodle') OR contains(web_url, 'groups.google')
           OR contains(web_url, '//newtab')
           OR contains(web_url, 'chrome-extension') OR contains(web_url, 'piazza') OR contains(web_url, 'file//'))
